-- Distinct rides started per driver.
SELECT driver_id, count(DISTINCT ride_id) AS rides FROM taxi_rides WHERE is_start GROUP BY driver_id
