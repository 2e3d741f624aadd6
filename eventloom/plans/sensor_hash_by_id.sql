-- Hash fields: id -> temperature text of its last arrival.
WITH u AS (SELECT seq, id, temperature FROM sensor_readings
           WHERE temperature IS NOT NULL AND NOT ((temperature)::VARCHAR LIKE '%nan'))
SELECT field, value FROM (
  SELECT id AS field, CASE WHEN temperature IS NULL THEN NULL WHEN (temperature)::VARCHAR LIKE '%nan' THEN 'NaN'
     WHEN temperature = trunc(temperature) AND abs(temperature) < 1e15 THEN printf('%.1f', temperature) ELSE (temperature)::VARCHAR END AS value, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rk FROM u
) WHERE rk = 1
