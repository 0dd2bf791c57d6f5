-- Each refresh run as it was last seen; seconds is null without a plausible end.
SELECT
    artifact_id,
    last_refresh.started_at AT TIME ZONE 'UTC' AS started_at,
    tenant_id,
    workspace_id,
    capacity_id,
    last_refresh.ended_at AT TIME ZONE 'UTC' AS ended_at,
    last_refresh.status AS status,
    last_refresh.refresh_type AS refresh_type,
    last_refresh.error_code AS error_code,
    if(ended_at >= started_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6, NULL) AS seconds
FROM refreshable_extracts
WHERE last_refresh.started_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY artifact_id, last_refresh.started_at ORDER BY extracted_at DESC, record_id DESC
) = 1
