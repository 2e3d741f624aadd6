-- Running count of each exact non-empty single-space word.
WITH toks AS (
  SELECT line_id, CASE WHEN line = '' THEN ['']
                       WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS tk
  FROM text_lines
), tokens AS (
  SELECT line_id, unnest(tk) AS token, generate_subscripts(tk, 1)::INTEGER AS position FROM toks
),
ne AS (SELECT line_id, token AS word, row_number() OVER (PARTITION BY line_id ORDER BY position) AS position
       FROM tokens WHERE token <> '')
SELECT line_id, position::INTEGER AS position, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, position) AS count
FROM ne
