SELECT * EXCLUDE (seconds), floor(seconds)::BIGINT AS duration_seconds FROM refresh_runs
