-- Hash fields: temperature text -> id of the last arrival with it.
WITH u AS (SELECT seq, id, temperature FROM sensor_readings
           WHERE temperature IS NOT NULL AND NOT ((temperature)::VARCHAR LIKE '%nan')), t AS (SELECT seq, id, CASE WHEN temperature IS NULL THEN NULL WHEN (temperature)::VARCHAR LIKE '%nan' THEN 'NaN'
     WHEN temperature = trunc(temperature) AND abs(temperature) < 1e15 THEN printf('%.1f', temperature) ELSE (temperature)::VARCHAR END AS field FROM u)
SELECT field, value FROM (
  SELECT field, id AS value, row_number() OVER (PARTITION BY field ORDER BY seq DESC) AS rk FROM t
) WHERE rk = 1
