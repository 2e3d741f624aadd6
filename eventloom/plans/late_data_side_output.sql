-- Readings arriving after their 15 s window expired (3 s delay, 60 s lateness).
WITH readings AS (
  SELECT seq, id, timestamp, temperature,
         CASE WHEN ((temperature)::VARCHAR LIKE '%nan') THEN NULL ELSE temperature END AS t
  FROM sensor_readings
),
r AS (SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm,
             max(timestamp) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 3 AS wm_after,
             (timestamp - (((timestamp) % 15) + 15) % 15) AS ws
      FROM readings),
c AS (SELECT *, ws + 15 AS we,
             CASE WHEN wm IS NULL OR wm < ws + 15 THEN 'on' WHEN wm < ws + 75 THEN 'late' ELSE 'drop' END AS cls
      FROM r)
SELECT seq, id, timestamp, temperature FROM c WHERE cls = 'drop'
