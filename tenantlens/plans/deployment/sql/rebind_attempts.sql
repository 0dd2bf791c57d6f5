SELECT
    deploy_id,
    target_name,
    coalesce(list_position(first_codes, 200), len(first_codes))::INT AS attempts,
    first_codes[1:attempts] AS codes,
    first_codes[attempts] AS last_code,
    last_code IS NOT DISTINCT FROM 200 AS succeeded
FROM rebind_tries
