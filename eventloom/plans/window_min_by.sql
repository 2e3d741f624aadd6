-- Per id and 15 s window: the reading with the smallest temperature, earliest seq on ties.
WITH b AS (SELECT *, (timestamp - (((timestamp) % 15) + 15) % 15) AS ws FROM sensor_readings
           WHERE temperature IS NOT NULL AND NOT ((temperature)::VARCHAR LIKE '%nan')),
r AS (SELECT *, row_number() OVER (PARTITION BY id, ws ORDER BY temperature, seq) AS rk FROM b)
SELECT id, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end, seq, timestamp, temperature
FROM r WHERE rk = 1
