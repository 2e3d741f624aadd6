-- Stretches of rides per driver without a break of 30 minutes or more.
WITH r AS (
  SELECT DISTINCT ride_id, driver_id, epoch_us(start_time) AS s, epoch_us(end_time) AS e
  FROM taxi_rides WHERE NOT is_start AND end_time > start_time
), b AS (
  SELECT *, max(e) OVER (PARTITION BY driver_id ORDER BY s, ride_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy FROM r
), m AS (
  SELECT *, count(*) FILTER (WHERE busy IS NULL OR s - busy >= 1800000000)
            OVER (PARTITION BY driver_id ORDER BY s, ride_id ROWS UNBOUNDED PRECEDING) AS stint FROM b
)
SELECT driver_id, make_timestamp(min(s)) AS stint_start, make_timestamp(max(e)) AS stint_end, count(*) AS rides,
       sum(greatest(e - greatest(s, coalesce(busy, s)), 0)) / 1e6 AS driving_seconds,
       sum(greatest(e - greatest(s, coalesce(busy, s)), 0)) > 7200000000 AS too_long
FROM m GROUP BY driver_id, stint
