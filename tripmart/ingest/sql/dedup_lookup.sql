-- uses: payment_codes, rate_codes, seed_code_maps, staged_trips
WITH codes AS (
    SELECT DISTINCT ON (code_set, code) *
    FROM (
        SELECT *, 'extra' AS origin FROM seed_code_maps WHERE code IS NOT NULL
        UNION ALL
        SELECT 'payment', payment_type, description, 'base' FROM payment_codes
        UNION ALL
        SELECT 'rate', ratecode_id, description, 'base' FROM rate_codes
    )
    ORDER BY origin, description NULLS LAST
)
SELECT *, (
    SELECT count(*) FROM staged_trips WHERE code = if(code_set = 'rate', ratecode_id, payment_type)
) AS trips
FROM codes
