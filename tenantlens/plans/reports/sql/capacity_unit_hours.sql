WITH snapshots AS (
    SELECT *, extracted_at AT TIME ZONE 'UTC' AS since
    FROM capacity_extracts
    QUALIFY row_number() OVER (PARTITION BY capacity_id, extracted_at ORDER BY record_id DESC) = 1
),
held AS (
    SELECT *, lead(since) OVER (PARTITION BY capacity_id ORDER BY since) AS held_until
    FROM snapshots
),
daily AS (
    SELECT
        held.*,
        midnight::DATE AS usage_date,
        epoch_us(least(held_until, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(since, midnight))
            AS micros
    FROM held,
        unnest(generate_series(since::DATE::TIMESTAMP, held_until, INTERVAL 1 DAY))
            AS element(midnight)
    WHERE state = 'Active'
),
sizes (sku, units) AS (
    VALUES
        ('C2', 2), ('C4', 4), ('C8', 8), ('C16', 16),
        ('C32', 32), ('C64', 64), ('C128', 128), ('C256', 256)
)
SELECT
    tenant_id,
    usage_date,
    count(DISTINCT capacity_id) AS capacities,
    sum(micros) / 3.6e9 AS active_hours,
    sum(micros * coalesce(units, 0)) / 3.6e9 AS unit_hours
FROM daily
LEFT JOIN sizes USING (sku)
WHERE micros > 0
GROUP BY ALL
