-- Distinct rides that start and end closer than 1 km to each named point, per hour.
WITH r AS (
  SELECT ride_id, is_start, CASE WHEN is_start THEN start_time ELSE end_time END AS t,
         CASE WHEN is_start THEN start_lon ELSE end_lon END AS rlon,
         CASE WHEN is_start THEN start_lat ELSE end_lat END AS rlat
  FROM taxi_rides
), d AS (
  SELECT ride_id, is_start, point_id, name, date_trunc('hour', t) AS h,
         110.25 * sqrt(pow((lat::FLOAT - rlat)::DOUBLE, 2)
                       + pow((lon::FLOAT - rlon)::DOUBLE * cos(rlat::DOUBLE), 2)) AS distance
  FROM r, geo_points
)
SELECT point_id, name, make_timestamp(epoch_us(h)) AS window_start,
       make_timestamp(epoch_us(h + INTERVAL 1 HOUR)) AS window_end,
       count(DISTINCT CASE WHEN is_start THEN ride_id END) AS pickups,
       count(DISTINCT CASE WHEN NOT is_start THEN ride_id END) AS dropoffs
FROM d WHERE NOT ((distance)::VARCHAR LIKE '%nan') AND distance < 1.0 GROUP BY ALL
