-- Per-id count as insertions and retractions.
WITH c AS (SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM sensor_readings)
SELECT seq, true AS flag, id, n AS count FROM c
UNION ALL
SELECT seq, false AS flag, id, n - 1 AS count FROM c WHERE n > 1
