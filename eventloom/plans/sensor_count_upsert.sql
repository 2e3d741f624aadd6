-- Per id: count and its JSON document.
SELECT id, count(*) AS count, '{"id":' || to_json(id)::VARCHAR || ',"count":' || count(*)::VARCHAR || '}' AS doc
FROM sensor_readings GROUP BY id
