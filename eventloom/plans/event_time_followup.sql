-- Distinct per-id timers at timestamp + 60 s.
SELECT DISTINCT id, make_timestamp((timestamp + 60) * 1000000) AS due_time FROM sensor_readings
