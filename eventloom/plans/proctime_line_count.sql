-- Identical lines per 5 s window of arrival time.
WITH b AS (SELECT value, (epoch_us(arrival_ts) - (((epoch_us(arrival_ts)) % 5000000) + 5000000) % 5000000) AS ws FROM sensor_lines)
SELECT value, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, count(*) AS n
FROM b GROUP BY value, ws
