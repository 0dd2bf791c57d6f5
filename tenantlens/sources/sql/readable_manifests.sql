-- The manifests whose body is a JSON object with a list of items.
SELECT deploy_id, workspace_id, started_at, doc
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM manifests)
WHERE json_type(doc, '$.items') = 'ARRAY'
