-- Ride events starting and ending inside the service box.
SELECT * REPLACE (make_timestamp(epoch_us(start_time)) AS start_time, make_timestamp(epoch_us(end_time)) AS end_time) FROM taxi_rides WHERE NOT ((start_lon::DOUBLE)::VARCHAR LIKE '%nan') AND NOT ((start_lat::DOUBLE)::VARCHAR LIKE '%nan') AND start_lon::DOUBLE BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND start_lat::DOUBLE BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT ((end_lon::DOUBLE)::VARCHAR LIKE '%nan') AND NOT ((end_lat::DOUBLE)::VARCHAR LIKE '%nan') AND end_lon::DOUBLE BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND end_lat::DOUBLE BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
