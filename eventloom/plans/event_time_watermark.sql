-- Event time and watermark (running max timestamp minus 3 s) per arrival.
SELECT seq, id, make_timestamp((timestamp) * 1000000) AS event_time,
       make_timestamp((max(timestamp) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 3) * 1000000) AS watermark
FROM sensor_readings
