-- Ride events and named points closer than 1 km (degrees passed to cos as radians).
WITH r AS (
  SELECT ride_id, is_start,
         CASE WHEN is_start THEN start_lon ELSE end_lon END AS rlon,
         CASE WHEN is_start THEN start_lat ELSE end_lat END AS rlat
  FROM taxi_rides
), d AS (
  SELECT ride_id, is_start, point_id,
         110.25 * sqrt(pow((lat::FLOAT - rlat)::DOUBLE, 2)
                       + pow((lon::FLOAT - rlon)::DOUBLE * cos(rlat::DOUBLE), 2)) AS distance
  FROM r, geo_points
)
SELECT ride_id, is_start, point_id, distance FROM d WHERE NOT ((distance)::VARCHAR LIKE '%nan') AND distance < 1.0
