-- Per id: number of rows and smallest usable temperature.
WITH readings AS (
  SELECT seq, id, timestamp, temperature,
         CASE WHEN ((temperature)::VARCHAR LIKE '%nan') THEN NULL ELSE temperature END AS t
  FROM sensor_readings
)
SELECT id, count(*) AS readings, min(t) AS min_temperature FROM readings GROUP BY id
