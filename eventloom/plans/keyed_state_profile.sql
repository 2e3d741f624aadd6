-- Per-id profile: count, last, last five usable, min, last timestamp.
WITH readings AS (
  SELECT seq, id, timestamp, temperature,
         CASE WHEN ((temperature)::VARCHAR LIKE '%nan') THEN NULL ELSE temperature END AS t
  FROM sensor_readings
),
last_row AS (
  SELECT id, t AS last_temperature, timestamp AS last_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rk FROM readings) WHERE rk = 1
), s AS (SELECT id, count(*) AS readings, min(t) AS min_temperature FROM readings GROUP BY id),
rec AS (
  SELECT id, list(t ORDER BY seq) AS recent
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rk FROM readings WHERE t IS NOT NULL)
  WHERE rk <= 5 GROUP BY id
)
SELECT s.id, s.readings, l.last_temperature, coalesce(rec.recent, []::DOUBLE[]) AS recent,
       s.min_temperature, l.last_timestamp
FROM s JOIN last_row l ON s.id = l.id LEFT JOIN rec ON s.id = rec.id
