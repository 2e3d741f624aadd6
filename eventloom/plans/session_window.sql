-- Per id: sessions split where consecutive timestamps are 10 s or more apart.
WITH readings AS (
  SELECT seq, id, timestamp, temperature,
         CASE WHEN ((temperature)::VARCHAR LIKE '%nan') THEN NULL ELSE temperature END AS t
  FROM sensor_readings
),
d AS (SELECT id, timestamp, count(*) AS n, min(t) AS m FROM readings GROUP BY id, timestamp),
f AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL OR timestamp - lag(timestamp) OVER w >= 10 THEN 1 ELSE 0 END AS st
      FROM d WINDOW w AS (PARTITION BY id ORDER BY timestamp)),
g AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sn FROM f)
SELECT id, make_timestamp((min(timestamp)) * 1000000) AS session_start, make_timestamp((max(timestamp) + 10) * 1000000) AS session_end,
       sum(n)::BIGINT AS cnt, min(m) AS min_temperature
FROM g GROUP BY id, sn
