-- Readings joined with the pieces of their id split on '_' (ids are ASCII here).
WITH p AS (
  SELECT seq, id, CASE WHEN id = '' THEN ['']
                       WHEN regexp_replace(id, '_+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(id, '_+$', ''), '_') END AS parts
  FROM sensor_readings
), u AS (SELECT seq, id, unnest(parts) AS word, generate_subscripts(parts, 1) AS position FROM p)
SELECT seq, id, position::INTEGER AS position, word, length(word)::INTEGER AS length FROM u
