-- Ride events numbered by event time, START before END, ride id.
SELECT row_number() OVER (ORDER BY event_time, is_start DESC, ride_id, taxi_id, driver_id) AS event_order,
       ride_id, is_start, make_timestamp(epoch_us(event_time)) AS event_time, taxi_id, driver_id
FROM (SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time FROM taxi_rides)
