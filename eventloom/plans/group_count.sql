-- Readings per id.
SELECT id, count(*) AS count FROM sensor_readings GROUP BY id
