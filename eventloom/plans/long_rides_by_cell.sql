-- Long-ride alerts per pickup cell of the START row.
WITH alerts AS (WITH s AS (SELECT DISTINCT ride_id, taxi_id, driver_id, start_time FROM taxi_rides WHERE is_start)
SELECT ride_id, taxi_id, driver_id, make_timestamp(epoch_us(start_time)) AS start_time,
       make_timestamp(epoch_us(start_time) + 7200000000) AS alert_time
FROM s
WHERE NOT EXISTS (SELECT 1 FROM taxi_rides e
                  WHERE NOT e.is_start AND e.ride_id = s.ride_id
                    AND e.end_time >= s.start_time AND e.end_time <= s.start_time + INTERVAL 2 HOUR)),
s AS (SELECT DISTINCT ride_id, start_lon, start_lat FROM taxi_rides WHERE is_start AND ride_id IN (SELECT ride_id FROM alerts)),
g AS (SELECT *, floor((74.05::DOUBLE - abs(start_lon::DOUBLE)) / 0.0014::DOUBLE)::BIGINT AS gx,
         floor((41.0::DOUBLE - start_lat::DOUBLE) / 0.00125::DOUBLE)::BIGINT AS gy
  FROM s WHERE NOT ((start_lon::DOUBLE)::VARCHAR LIKE '%nan') AND NOT ((start_lat::DOUBLE)::VARCHAR LIKE '%nan'))
SELECT (gx + 250 * gy)::INTEGER AS cell, count(*) AS alerts FROM g WHERE gx BETWEEN 0 AND 249 AND gy BETWEEN 0 AND 399 GROUP BY gx, gy
