SELECT
    model.deploy_id,
    model_name,
    model_id,
    if(model_id IS NULL, NULL, '{"notifyOption":"NoNotification","retryCount":"3"}') AS request,
    count(call_id) > 0 AS "called",
    first(status_code ORDER BY called_at, call_id) AS status_code
FROM deployed_models AS model
LEFT JOIN replies AS reply
    ON reply.deploy_id = model.deploy_id AND target_name = model_name AND call_kind = 'refresh'
GROUP BY ALL
