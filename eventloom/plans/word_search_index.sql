-- Where each word occurs, and its count weighted by how few files hold it.
WITH t AS (
  SELECT doc_name, line_no, unnest(list_filter(regexp_split_to_array(lower(line), '[^a-z0-9_]+'), lambda x: x <> '')) AS word
  FROM text_lines
), f AS (
  SELECT doc_name, word, count(*) AS n, list_sort(list(DISTINCT line_no)) AS lines FROM t GROUP BY doc_name, word
)
SELECT doc_name, word, n, lines, count(*) OVER (PARTITION BY word) AS docs,
       n * ln((SELECT count(DISTINCT doc_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM f
