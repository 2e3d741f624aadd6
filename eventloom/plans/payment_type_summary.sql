-- Per UTC hour and normalised payment type: fares, exact tip total (null as 0) and exact mean tip.
WITH f AS (
  SELECT floor(epoch_us(start_time) / 3600000000)::BIGINT AS h,
         CASE WHEN upper(trim(payment_type)) IN ('CARD', 'CASH') THEN upper(trim(payment_type)) ELSE 'UNKNOWN' END AS payment,
         tip
  FROM taxi_fares
), g AS (
  SELECT h, payment, count(*) AS fares,
         sum(CAST(tip::DOUBLE * 1180591620717411303424.0::DOUBLE AS HUGEINT)) AS s, count(tip) AS k
  FROM f GROUP BY h, payment
)
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       payment, fares,
       CAST(coalesce(s, 0) AS DOUBLE) / 1180591620717411303424.0::DOUBLE AS tips,
       CASE WHEN k = 0 THEN NULL ELSE sign(s) * CAST(CAST(
         CASE WHEN (61 - (CASE WHEN s = 0 THEN 0 ELSE floor(log2(CAST(abs(s) AS DOUBLE) / k))::INTEGER END)) >= 0
              THEN (abs(s) << (61 - (CASE WHEN s = 0 THEN 0 ELSE floor(log2(CAST(abs(s) AS DOUBLE) / k))::INTEGER END))) // k
              ELSE (abs(s) // k) >> (-(61 - (CASE WHEN s = 0 THEN 0 ELSE floor(log2(CAST(abs(s) AS DOUBLE) / k))::INTEGER END))) END
         AS BIGINT) AS DOUBLE)
         * pow(2.0, -70 - (61 - (CASE WHEN s = 0 THEN 0 ELSE floor(log2(CAST(abs(s) AS DOUBLE) / k))::INTEGER END))) END AS mean_tip
FROM g
