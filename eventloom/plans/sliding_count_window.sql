-- Per id: at every second arrival, the last five arrivals.
WITH readings AS (
  SELECT seq, id, timestamp, temperature,
         CASE WHEN ((temperature)::VARCHAR LIKE '%nan') THEN NULL ELSE temperature END AS t
  FROM sensor_readings
), n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS r FROM readings)
SELECT a.id, a.r::BIGINT AS row_no, a.seq AS last_seq, count(*) AS cnt,
       CAST(sum(CAST(b.t * 1180591620717411303424.0::DOUBLE AS HUGEINT)) AS DOUBLE) / 1180591620717411303424.0::DOUBLE AS temperature_sum
FROM n a JOIN n b ON a.id = b.id AND b.r BETWEEN a.r - 4 AND a.r
WHERE a.r % 2 = 0
GROUP BY a.id, a.r, a.seq
