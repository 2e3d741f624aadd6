-- Label = id followed by 'temperature'.
SELECT seq, id || 'temperature' AS label FROM sensor_readings
