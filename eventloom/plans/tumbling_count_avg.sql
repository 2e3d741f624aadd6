-- Per id and 10 s window: count and exact average.
WITH readings AS (
  SELECT seq, id, timestamp, temperature,
         CASE WHEN ((temperature)::VARCHAR LIKE '%nan') THEN NULL ELSE temperature END AS t
  FROM sensor_readings
), b AS (SELECT *, (timestamp - (((timestamp) % 10) + 10) % 10) AS ws FROM readings),
g AS (SELECT id, ws, count(*) AS cnt, sum(CAST(t * 1180591620717411303424.0::DOUBLE AS HUGEINT)) AS s, count(t) AS k FROM b GROUP BY id, ws)
SELECT id, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       cnt, CASE WHEN k = 0 THEN NULL ELSE sign(s) * CAST(CAST(CASE WHEN (61 - (CASE WHEN s = 0 THEN 0 ELSE floor(log2(CAST(abs(s) AS DOUBLE) / k))::INTEGER END)) >= 0 THEN (abs(s) << (61 - (CASE WHEN s = 0 THEN 0 ELSE floor(log2(CAST(abs(s) AS DOUBLE) / k))::INTEGER END))) // k ELSE (abs(s) // k) >> (-(61 - (CASE WHEN s = 0 THEN 0 ELSE floor(log2(CAST(abs(s) AS DOUBLE) / k))::INTEGER END))) END AS BIGINT) AS DOUBLE) * pow(2.0, -70 - (61 - (CASE WHEN s = 0 THEN 0 ELSE floor(log2(CAST(abs(s) AS DOUBLE) / k))::INTEGER END))) END AS avg_temp
FROM g
