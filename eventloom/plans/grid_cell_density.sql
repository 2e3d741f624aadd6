-- Ride starts per 250 x 400 grid cell with the cell centre.
WITH g AS (SELECT *, floor((74.05::DOUBLE - abs(start_lon::DOUBLE)) / 0.0014::DOUBLE)::BIGINT AS gx,
         floor((41.0::DOUBLE - start_lat::DOUBLE) / 0.00125::DOUBLE)::BIGINT AS gy
  FROM (SELECT * FROM taxi_rides WHERE is_start) WHERE NOT ((start_lon::DOUBLE)::VARCHAR LIKE '%nan') AND NOT ((start_lat::DOUBLE)::VARCHAR LIKE '%nan'))
SELECT (gx + 250 * gy)::INTEGER AS cell,
       -(74.05::DOUBLE - 0.0014::DOUBLE * gx - 0.0007::DOUBLE) AS centre_lon,
       41.0::DOUBLE - 0.00125::DOUBLE * gy - 0.000625::DOUBLE AS centre_lat,
       count(*) AS n
FROM g WHERE gx BETWEEN 0 AND 249 AND gy BETWEEN 0 AND 399 GROUP BY gx, gy
