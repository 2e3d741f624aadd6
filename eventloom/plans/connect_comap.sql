-- Numbers 1..10 doubled, interleaved with every token paired with 1.
WITH toks AS (
  SELECT line_id, CASE WHEN line = '' THEN ['']
                       WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS tk
  FROM text_lines
), tokens AS (
  SELECT line_id, unnest(tk) AS token, generate_subscripts(tk, 1)::INTEGER AS position FROM toks
)
SELECT 'number' AS side, NULL::BIGINT AS line_id, NULL::INTEGER AS position, (2 * n)::BIGINT AS number,
       NULL::VARCHAR AS word, NULL::BIGINT AS one
FROM range(1, 11) r(n)
UNION ALL
SELECT 'word', line_id, position, NULL, token, 1 FROM tokens
