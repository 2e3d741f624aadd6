-- Per id and 15 s window: minimum and last arrival's timestamp.
WITH readings AS (
  SELECT seq, id, timestamp, temperature,
         CASE WHEN ((temperature)::VARCHAR LIKE '%nan') THEN NULL ELSE temperature END AS t
  FROM sensor_readings
), b AS (SELECT *, (timestamp - (((timestamp) % 15) + 15) % 15) AS ws FROM readings)
SELECT id, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
       min(t) AS min_temperature, arg_max(timestamp, seq) AS last_timestamp
FROM b GROUP BY id, ws
