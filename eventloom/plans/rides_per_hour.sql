-- Distinct rides started per UTC hour of start time.
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(DISTINCT ride_id) AS rides
FROM (SELECT floor(epoch_us(start_time) / 3600000000)::BIGINT AS h, ride_id FROM taxi_rides WHERE is_start)
GROUP BY h
