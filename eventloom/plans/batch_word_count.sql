-- Occurrences of every single-space token.
WITH toks AS (
  SELECT line_id, CASE WHEN line = '' THEN ['']
                       WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS tk
  FROM text_lines
), tokens AS (
  SELECT line_id, unnest(tk) AS token, generate_subscripts(tk, 1)::INTEGER AS position FROM toks
)
SELECT token AS word, count(*) AS n FROM tokens GROUP BY token
