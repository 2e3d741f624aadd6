-- Rides with a START and no END within [start, start + 2 h].
WITH s AS (SELECT DISTINCT ride_id, taxi_id, driver_id, start_time FROM taxi_rides WHERE is_start)
SELECT ride_id, taxi_id, driver_id, make_timestamp(epoch_us(start_time)) AS start_time,
       make_timestamp(epoch_us(start_time) + 7200000000) AS alert_time
FROM s
WHERE NOT EXISTS (SELECT 1 FROM taxi_rides e
                  WHERE NOT e.is_start AND e.ride_id = s.ride_id
                    AND e.end_time >= s.start_time AND e.end_time <= s.start_time + INTERVAL 2 HOUR)
