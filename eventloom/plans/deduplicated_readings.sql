-- The first delivery of every distinct reading.
SELECT seq, id, timestamp, temperature
FROM (SELECT *, row_number() OVER (
        PARTITION BY id, timestamp, CASE WHEN temperature = 0 THEN 0 ELSE temperature END ORDER BY seq) AS delivery
      FROM sensor_readings)
WHERE delivery = 1
