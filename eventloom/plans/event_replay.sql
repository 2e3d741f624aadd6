-- Every reading with its event time.
SELECT seq, id, timestamp, temperature, make_timestamp((timestamp) * 1000000) AS event_time FROM sensor_readings
