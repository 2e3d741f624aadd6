-- Rides, tips and fares per driver and hour over the pairs of cleansed START rows and fares.
WITH s AS (SELECT DISTINCT * FROM taxi_rides WHERE is_start AND NOT ((start_lon::DOUBLE)::VARCHAR LIKE '%nan') AND NOT ((start_lat::DOUBLE)::VARCHAR LIKE '%nan') AND start_lon::DOUBLE BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND start_lat::DOUBLE BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT ((end_lon::DOUBLE)::VARCHAR LIKE '%nan') AND NOT ((end_lat::DOUBLE)::VARCHAR LIKE '%nan') AND end_lon::DOUBLE BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND end_lat::DOUBLE BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE),
pairs AS (SELECT s.ride_id, s.driver_id, s.start_time, f.tip, f.total_fare
          FROM s JOIN (SELECT DISTINCT * FROM taxi_fares) f ON s.ride_id = f.ride_id)
SELECT make_timestamp(epoch_us(date_trunc('hour', start_time))) AS window_start,
       make_timestamp(epoch_us(date_trunc('hour', start_time) + INTERVAL 1 HOUR)) AS window_end, driver_id,
       count(DISTINCT ride_id) AS rides,
       coalesce(sum(CASE WHEN tip::VARCHAR LIKE '%nan' THEN 0 ELSE tip::DOUBLE END), 0) AS tips,
       coalesce(sum(CASE WHEN total_fare::VARCHAR LIKE '%nan' THEN 0 ELSE total_fare::DOUBLE END), 0) AS total_fares
FROM pairs GROUP BY ALL
