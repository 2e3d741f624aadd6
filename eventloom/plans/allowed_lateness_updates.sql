-- Firings of 15 s minimum windows: on time, and again per admitted late row.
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
      FROM r),
ot AS (SELECT id, ws, we, min(t) AS mn, arg_max(timestamp, seq) AS lt FROM c WHERE cls = 'on' GROUP BY id, ws, we),
marks AS (SELECT seq, wm_after FROM r),
fire AS (SELECT ot.*, coalesce((SELECT min(seq) FROM marks WHERE marks.wm_after >= ot.we), 0) AS fired_by FROM ot),
late AS (SELECT c.id, c.ws, c.we, c.seq AS fired_by, c.timestamp AS lt,
                min(c.t) OVER (PARTITION BY c.id, c.ws ORDER BY c.seq ROWS UNBOUNDED PRECEDING) AS lmin
         FROM c WHERE cls = 'late')
SELECT id, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((we) * 1000000) AS window_end, fired_by,
       mn AS min_temperature, lt AS last_timestamp FROM fire
UNION ALL
SELECT late.id, make_timestamp((late.ws) * 1000000), make_timestamp((late.we) * 1000000), late.fired_by,
       least(ot.mn, late.lmin), late.lt
FROM late LEFT JOIN ot ON late.id = ot.id AND late.ws = ot.ws
