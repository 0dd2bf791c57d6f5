-- Each operation's first final poll, or else its last one.
SELECT deploy_id, operation_id, status, terminal, result_id, called_at AS decided_at, polls
FROM (
    SELECT
        *,
        coalesce(status IN ('Succeeded', 'Failed'), false) AS terminal,
        row_number() OVER (
            PARTITION BY deploy_id, operation_id ORDER BY called_at, call_id
        ) AS polls
    FROM replies
    WHERE call_kind = 'poll' AND operation_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY deploy_id, operation_id ORDER BY terminal DESC, if(terminal, polls, -polls)
) = 1
