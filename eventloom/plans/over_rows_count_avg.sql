-- Count and exact average over the current and two preceding rows.
WITH readings AS (
  SELECT seq, id, timestamp, temperature,
         CASE WHEN ((temperature)::VARCHAR LIKE '%nan') THEN NULL ELSE temperature END AS t
  FROM sensor_readings
), n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp, seq) AS r FROM readings),
f AS (SELECT a.id, a.seq, a.timestamp, count(*) AS cnt, sum(CAST(b.t * 1180591620717411303424.0::DOUBLE AS HUGEINT)) AS s, count(b.t) AS k
      FROM n a JOIN n b ON a.id = b.id AND b.r BETWEEN a.r - 2 AND a.r
      GROUP BY a.id, a.seq, a.timestamp)
SELECT id, seq, timestamp, cnt, CASE WHEN k = 0 THEN NULL ELSE sign(s) * CAST(CAST(CASE WHEN (61 - (CASE WHEN s = 0 THEN 0 ELSE floor(log2(CAST(abs(s) AS DOUBLE) / k))::INTEGER END)) >= 0 THEN (abs(s) << (61 - (CASE WHEN s = 0 THEN 0 ELSE floor(log2(CAST(abs(s) AS DOUBLE) / k))::INTEGER END))) // k ELSE (abs(s) // k) >> (-(61 - (CASE WHEN s = 0 THEN 0 ELSE floor(log2(CAST(abs(s) AS DOUBLE) / k))::INTEGER END))) END AS BIGINT) AS DOUBLE) * pow(2.0, -70 - (61 - (CASE WHEN s = 0 THEN 0 ELSE floor(log2(CAST(abs(s) AS DOUBLE) / k))::INTEGER END))) END AS avg_temp FROM f
