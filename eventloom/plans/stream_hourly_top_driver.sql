-- Per UTC hour, the driver with the largest exact tip total; ties to the smallest id.
WITH totals AS (
  SELECT floor(epoch_us(start_time) / 3600000000)::BIGINT AS h, driver_id,
         sum(coalesce(CAST(tip::DOUBLE * 1180591620717411303424.0::DOUBLE AS HUGEINT), 0)) AS tips
  FROM taxi_fares
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY h ORDER BY tips DESC, driver_id) AS rn FROM totals
)
SELECT make_timestamp(h * 3600000000) AS window_start,
       make_timestamp((h + 1) * 3600000000) AS window_end,
       driver_id,
       CAST(tips AS DOUBLE) / 1180591620717411303424.0::DOUBLE AS tips
FROM ranked
WHERE rn = 1
