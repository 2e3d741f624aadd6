-- One text document per reading.
SELECT seq, id, CASE WHEN temperature IS NULL THEN NULL WHEN (temperature)::VARCHAR LIKE '%nan' THEN 'NaN'
     WHEN temperature = trunc(temperature) AND abs(temperature) < 1e15 THEN printf('%.1f', temperature) ELSE (temperature)::VARCHAR END AS temperature, timestamp::VARCHAR AS ts FROM sensor_readings
