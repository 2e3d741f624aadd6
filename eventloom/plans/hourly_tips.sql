-- Exact tip total per driver and UTC hour of start_time; a null tip counts as 0.
SELECT make_timestamp(h * 3600000000) AS window_start,
       make_timestamp((h + 1) * 3600000000) AS window_end,
       driver_id,
       CAST(tips AS DOUBLE) / 1180591620717411303424.0::DOUBLE AS tips
FROM (
  SELECT floor(epoch_us(start_time) / 3600000000)::BIGINT AS h, driver_id,
         sum(coalesce(CAST(tip::DOUBLE * 1180591620717411303424.0::DOUBLE AS HUGEINT), 0)) AS tips
  FROM taxi_fares
  GROUP BY 1, 2
)
