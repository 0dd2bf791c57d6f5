-- The latest extract row of each capacity.
SELECT *
FROM capacity_extracts
QUALIFY row_number() OVER (PARTITION BY capacity_id ORDER BY extracted_at DESC, record_id DESC) = 1
