-- Running count of each lower-cased \\W+ word.
WITH s AS (
  SELECT line_id, list_filter(regexp_split_to_array(lower(line), '[^a-z0-9_]+'), lambda x: x <> '') AS tk FROM text_lines
), t AS (SELECT line_id, unnest(tk) AS word, generate_subscripts(tk, 1) AS position FROM s)
SELECT line_id, position::INTEGER AS position, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, position) AS count
FROM t
