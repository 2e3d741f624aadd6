-- Route high above 30, else low (null and NaN low).
SELECT seq, id, timestamp, temperature,
       CASE WHEN temperature IS NOT NULL AND NOT ((temperature)::VARCHAR LIKE '%nan') AND temperature > 30 THEN 'high' ELSE 'low' END AS route
FROM sensor_readings
