-- Rides under way per hour: peak, its first moment, and mean.
WITH r AS (
  SELECT DISTINCT ride_id, epoch_us(start_time) AS s, epoch_us(end_time) AS e
  FROM taxi_rides WHERE NOT is_start AND end_time > start_time
), parts AS (
  SELECT h * 3600000000 AS h, greatest(s, h * 3600000000) AS s, least(e, (h + 1) * 3600000000) AS e
  FROM (SELECT s, e, unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) AS h FROM r)
), changes AS (
  SELECT h, t, sum(c) AS c FROM (SELECT h, s AS t, 1 AS c FROM parts UNION ALL SELECT h, e, -1 FROM parts) GROUP BY h, t
), levels AS (
  SELECT h, t, sum(c) OVER (PARTITION BY h ORDER BY t) AS n FROM changes
), peaks AS (
  SELECT h, n, t FROM levels QUALIFY row_number() OVER (PARTITION BY h ORDER BY n DESC, t) = 1
), means AS (SELECT h, sum(e - s) / 3.6e9 AS mean_rides FROM parts GROUP BY h)
SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end, n::BIGINT AS peak,
       make_timestamp(t) AS peak_time, mean_rides
FROM peaks JOIN means USING (h)
