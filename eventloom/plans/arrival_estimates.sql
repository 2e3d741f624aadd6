-- Per ride start, the rides that ended earlier in its destination's cell, and the time that their pace gives.
WITH placed AS (
  SELECT DISTINCT ride_id, is_start, start_time, end_time,
         floor((74.05::DOUBLE - abs(start_lon::DOUBLE)) / 0.0014::DOUBLE) AS sx,
         floor((41.0::DOUBLE - start_lat::DOUBLE) / 0.00125::DOUBLE) AS sy,
         floor((74.05::DOUBLE - abs(end_lon::DOUBLE)) / 0.0014::DOUBLE) AS ex,
         floor((41.0::DOUBLE - end_lat::DOUBLE) / 0.00125::DOUBLE) AS ey,
         110.25 * sqrt(pow((start_lat - end_lat)::DOUBLE, 2)
                       + pow((start_lon - end_lon)::DOUBLE * cos(end_lat::DOUBLE), 2)) AS distance
  FROM taxi_rides
  WHERE NOT isnan(start_lon) AND NOT isnan(start_lat) AND NOT isnan(end_lon) AND NOT isnan(end_lat)
), events AS (
  SELECT *, (ex + 250 * ey)::INTEGER AS cell FROM placed
  WHERE sx BETWEEN 0 AND 249 AND sy BETWEEN 0 AND 399 AND ex BETWEEN 0 AND 249 AND ey BETWEEN 0 AND 399
), matched AS (
  SELECT s.ride_id, s.start_time, s.cell, s.distance, count(e.ride_id) AS earlier_rides,
         sum(epoch_us(e.end_time) - epoch_us(e.start_time)) / 1e6 AS seconds, sum(e.distance) AS travelled
  FROM events s LEFT JOIN events e ON NOT e.is_start AND e.cell = s.cell AND e.end_time < s.start_time
  WHERE s.is_start GROUP BY s.ride_id, s.start_time, s.cell, s.distance
)
SELECT ride_id, make_timestamp(epoch_us(start_time)) AS start_time, cell, earlier_rides,
       CASE WHEN travelled > 0 THEN distance * (seconds / travelled) END AS estimate_seconds
FROM matched
