WITH memberships AS (
    SELECT
        workspace_id,
        nullif(lower(trim(member.user_id, ' ')), '') AS user_id,
        CASE
            WHEN bool_or(member.access_right = 'Admin') THEN 'Admin'
            WHEN bool_or(member.access_right = 'Member') THEN 'Member'
            WHEN bool_or(member.access_right = 'Contributor') THEN 'Contributor'
            WHEN bool_or(member.access_right = 'Viewer') THEN 'Viewer'
        END AS access_right,
        coalesce(bool_or(member.user_type = 'Guest'), false) AS is_guest
    FROM latest_scans, unnest(members) AS element(member)
    GROUP BY ALL
)
SELECT memberships.*, count(activity_id) AS activities, max(created_at) AS last_activity_at
FROM memberships
LEFT JOIN distinct_activities USING (workspace_id, user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
