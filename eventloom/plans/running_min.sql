-- Rolling minimum per id, timestamp of the first reading.
WITH readings AS (
  SELECT seq, id, timestamp, temperature,
         CASE WHEN ((temperature)::VARCHAR LIKE '%nan') THEN NULL ELSE temperature END AS t
  FROM sensor_readings
)
SELECT seq, id, first_value(timestamp) OVER (PARTITION BY id ORDER BY seq) AS timestamp,
       min(t) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM readings
