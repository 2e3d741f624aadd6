-- Enriched pairs per pickup cell: distinct rides and exact tip total.
WITH pairs AS (SELECT s.ride_id, s.taxi_id, s.driver_id, make_timestamp(epoch_us(s.start_time)) AS start_time,
       s.start_lon, s.start_lat, s.end_lon, s.end_lat, s.passenger_cnt,
       f.payment_type, f.tip, f.tolls, f.total_fare
FROM (SELECT DISTINCT * FROM taxi_rides WHERE is_start) s
JOIN (SELECT DISTINCT * FROM taxi_fares) f ON s.ride_id = f.ride_id),
g AS (SELECT *, floor((74.05::DOUBLE - abs(start_lon::DOUBLE)) / 0.0014::DOUBLE)::BIGINT AS gx,
         floor((41.0::DOUBLE - start_lat::DOUBLE) / 0.00125::DOUBLE)::BIGINT AS gy
  FROM pairs WHERE NOT ((start_lon::DOUBLE)::VARCHAR LIKE '%nan') AND NOT ((start_lat::DOUBLE)::VARCHAR LIKE '%nan'))
SELECT (gx + 250 * gy)::INTEGER AS cell, count(DISTINCT ride_id) AS rides,
       CAST(sum(coalesce(CAST(tip::DOUBLE * 1180591620717411303424.0::DOUBLE AS HUGEINT), 0)) AS DOUBLE) / 1180591620717411303424.0::DOUBLE AS tips
FROM g WHERE gx BETWEEN 0 AND 249 AND gy BETWEEN 0 AND 399 GROUP BY gx, gy
