-- Jumps above 10 between consecutive usable readings of an id.
WITH u AS (SELECT seq, id, temperature FROM sensor_readings
           WHERE temperature IS NOT NULL AND NOT ((temperature)::VARCHAR LIKE '%nan')),
p AS (SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous FROM u)
SELECT seq, id, previous, temperature AS current FROM p
WHERE previous IS NOT NULL AND abs(temperature - previous) > 10
