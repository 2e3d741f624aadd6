-- Readings whose id starts with sensor_1.
SELECT seq, id, timestamp, temperature FROM sensor_readings WHERE starts_with(id, 'sensor_1')
