-- Readings reordered and paired with one.
SELECT seq, id, temperature, timestamp, 1::INTEGER AS one FROM sensor_readings
