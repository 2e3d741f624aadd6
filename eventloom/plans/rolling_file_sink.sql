-- SensorReading(id,timestamp,temperature) per reading.
SELECT 'SensorReading(' || id || ',' || timestamp::VARCHAR || ',' || coalesce(CASE WHEN temperature IS NULL THEN NULL WHEN (temperature)::VARCHAR LIKE '%nan' THEN 'NaN'
     WHEN temperature = trunc(temperature) AND abs(temperature) < 1e15 THEN printf('%.1f', temperature) ELSE (temperature)::VARCHAR END, 'null') || ')' AS value
FROM sensor_readings
