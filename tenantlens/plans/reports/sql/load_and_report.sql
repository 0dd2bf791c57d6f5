WITH runs (load_run, first_day, run_at) AS (
    VALUES
        (1, DATE '2025-03-17', TIMESTAMP '2025-03-31'),
        (2, DATE '2025-03-31', TIMESTAMP '2025-04-14'),
        (3, DATE '2025-04-14', TIMESTAMP 'infinity')
),
facts AS (
    SELECT
        load_run, tenant_id, 'activity' AS kind, activity_date - first_day AS age,
        user_id, workspace_id
    FROM valid_activities
    JOIN runs ON published_at < run_at
    UNION ALL BY NAME
    SELECT
        load_run,
        last(tenant_id ORDER BY extracted_at, record_id) AS tenant_id,
        'workspace' AS kind,
        min(extracted_at AT TIME ZONE 'UTC')::DATE - first_day AS age
    FROM workspace_extracts
    JOIN runs ON extracted_at AT TIME ZONE 'UTC' < run_at
    GROUP BY load_run, first_day, workspace_id
    UNION ALL BY NAME
    SELECT
        load_run,
        last(tenant_id ORDER BY extracted_at, record_id) AS tenant_id,
        'failure' AS kind,
        min(last_refresh.started_at AT TIME ZONE 'UTC')::DATE - first_day AS age
    FROM refreshable_extracts
    JOIN runs ON extracted_at AT TIME ZONE 'UTC' < run_at
    GROUP BY load_run, first_day, artifact_id, last_refresh.started_at
    HAVING last(last_refresh.status ORDER BY extracted_at, record_id) = 'Failed'
)
SELECT
    load_run,
    tenant_id,
    count(*) FILTER (kind = 'activity' AND age >= 0) AS activities,
    count(DISTINCT user_id) FILTER (age >= 0) AS users,
    count(DISTINCT workspace_id) FILTER (age >= 0) AS used_workspaces,
    count(*) FILTER (age < 0) AS previous_activities,
    count(*) FILTER (kind = 'workspace') AS new_workspaces,
    count(*) FILTER (kind = 'failure') AS failed_refreshes
FROM facts
WHERE age BETWEEN if(kind = 'activity', -14, 0) AND 13
GROUP BY ALL
