-- The activities that the curated table takes.
SELECT * FROM distinct_activities WHERE created_at IS NOT NULL AND operation IS NOT NULL
