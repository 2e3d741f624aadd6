-- Two highest usable temperatures per id (the table-aggregate instance).
WITH r AS (
  SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY temperature DESC) AS rk
  FROM sensor_readings WHERE temperature IS NOT NULL AND NOT ((temperature)::VARCHAR LIKE '%nan')
)
SELECT id, rk::INTEGER AS rank, temperature FROM r WHERE rk <= 2
