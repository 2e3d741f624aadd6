-- One record per ride from its START row, END row and distinct fares.
WITH s AS (SELECT DISTINCT ride_id, driver_id, start_time FROM taxi_rides WHERE is_start),
e AS (SELECT DISTINCT ride_id, driver_id, start_time, end_time FROM taxi_rides WHERE NOT is_start),
f AS (SELECT ride_id, count(*) AS fares, any_value(tip) AS tip, any_value(total_fare) AS total_fare
      FROM (SELECT DISTINCT * FROM taxi_fares) GROUP BY ride_id),
ids AS (SELECT ride_id FROM taxi_rides UNION SELECT ride_id FROM taxi_fares)
SELECT ride_id, CASE WHEN s.ride_id IS NULL THEN e.driver_id ELSE s.driver_id END AS driver_id,
       make_timestamp(epoch_us(coalesce(s.start_time, e.start_time))) AS start_time,
       make_timestamp(epoch_us(e.end_time)) AS end_time,
       (epoch_us(e.end_time) - epoch_us(coalesce(s.start_time, e.start_time))) / 1e6 AS duration_seconds,
       coalesce(fares, 0) AS fares, CASE WHEN fares = 1 THEN tip END AS tip,
       CASE WHEN fares = 1 THEN total_fare END AS total_fare,
       s.ride_id IS NOT NULL AND e.ride_id IS NOT NULL AND coalesce(fares, 0) = 1 AS complete
FROM ids LEFT JOIN s USING (ride_id) LEFT JOIN e USING (ride_id) LEFT JOIN f USING (ride_id)
