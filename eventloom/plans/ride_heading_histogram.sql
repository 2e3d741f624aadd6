-- START rows per integer direction angle, trunc(degrees(atan2(...))) + 179.
WITH d AS (
  SELECT (end_lat - start_lat)::DOUBLE AS dlat,
         (end_lon - start_lon)::DOUBLE * cos(start_lat::DOUBLE) AS x
  FROM taxi_rides
  WHERE is_start AND NOT ((start_lon::DOUBLE)::VARCHAR LIKE '%nan') AND NOT ((start_lat::DOUBLE)::VARCHAR LIKE '%nan') AND NOT ((end_lon::DOUBLE)::VARCHAR LIKE '%nan') AND NOT ((end_lat::DOUBLE)::VARCHAR LIKE '%nan')
)
SELECT (trunc(degrees(atan2(CASE WHEN dlat = 0 THEN 0.0 ELSE dlat END,
                            CASE WHEN x = 0 THEN 0.0 ELSE x END)))::INTEGER + 179)::INTEGER AS angle,
       count(*) AS n
FROM d GROUP BY 1
