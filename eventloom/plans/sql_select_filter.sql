-- id and temperature of sensor_1.
SELECT seq, id, temperature FROM sensor_readings WHERE id = 'sensor_1'
