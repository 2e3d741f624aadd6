-- Per id: full windows of two consecutive arrivals.
WITH readings AS (
  SELECT seq, id, timestamp, temperature,
         CASE WHEN ((temperature)::VARCHAR LIKE '%nan') THEN NULL ELSE temperature END AS t
  FROM sensor_readings
), n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS r FROM readings)
SELECT id, ((r - 1) // 2 + 1)::BIGINT AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) AS readings, CAST(sum(CAST(t * 1180591620717411303424.0::DOUBLE AS HUGEINT)) AS DOUBLE) / 1180591620717411303424.0::DOUBLE AS temperature_sum
FROM n GROUP BY id, (r - 1) // 2 HAVING count(*) = 2
