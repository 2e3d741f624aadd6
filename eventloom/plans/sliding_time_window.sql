-- Per id: count and minimum over 15 s windows sliding by 3 s.
WITH readings AS (
  SELECT seq, id, timestamp, temperature,
         CASE WHEN ((temperature)::VARCHAR LIKE '%nan') THEN NULL ELSE temperature END AS t
  FROM sensor_readings
), b AS (SELECT id, t, (timestamp - (((timestamp) % 3) + 3) % 3) - 3 * k AS ws FROM readings, range(0, 5) r(k))
SELECT id, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
       count(*) AS cnt, min(t) AS min_temperature
FROM b GROUP BY id, ws
