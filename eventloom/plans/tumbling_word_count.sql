-- Words per 5 s window; rows behind an earlier row's window end are dropped.
WITH t AS (
  SELECT msg_offset, CASE WHEN value = '' THEN ['']
                          WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS tk
  FROM timed_words
), v AS (
  SELECT msg_offset, TRY_CAST(tk[1] AS BIGINT) AS ms, tk[2] AS word
  FROM t WHERE len(tk) >= 2 AND regexp_full_match(tk[1], '[+-]?[0-9]+') AND TRY_CAST(tk[1] AS BIGINT) IS NOT NULL
), m AS (
  SELECT *, max(ms) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
         (ms - (((ms) % 5000) + 5000) % 5000) AS ws
  FROM v
)
SELECT word, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, count(*) AS n
FROM m WHERE mb IS NULL OR mb < ws + 5000 GROUP BY word, ws
