-- id and temperature of sensor_1 readings.
SELECT id, temperature FROM sensor_readings WHERE id = 'sensor_1'
