-- Valid parsed sensor lines.
WITH parts AS (
  SELECT msg_offset, value, string_split(value, ',') AS f FROM sensor_lines
), fields AS (
  SELECT msg_offset, value, len(f) AS nf,
         regexp_replace(f[1], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS f_id,
         regexp_replace(f[2], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS f_ts,
         regexp_replace(f[3], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS f_temp
  FROM parts
), parsed AS (
  SELECT msg_offset, f_id AS id,
         CASE WHEN regexp_full_match(f_ts, '[+-]?[0-9]+') THEN TRY_CAST(f_ts AS BIGINT) END AS timestamp,
         CASE WHEN regexp_full_match(f_temp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(f_temp AS DOUBLE) END AS temperature,
         nf
  FROM fields
), valid AS (
  SELECT msg_offset, id, timestamp, temperature FROM parsed
  WHERE nf >= 3 AND id <> '' AND timestamp IS NOT NULL AND temperature IS NOT NULL
)
SELECT * FROM valid
