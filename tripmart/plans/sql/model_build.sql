-- uses: fact_rows
SELECT *
FROM (
    VALUES
        ('stg_yellow', 'view', (SELECT count(*) FROM staged_trips WHERE service_type = 'yellow')),
        ('stg_green', 'view', (SELECT count(*) FROM staged_trips WHERE service_type = 'green')),
        ('silver_trips', 'view', (SELECT count(*) FROM silver_trips)),
        ('payment_type_lookup', 'table', (SELECT count(*) FROM payment_codes)),
        ('ratecode_lookup', 'table', (SELECT count(*) FROM rate_codes)),
        ('dim_payment_type', 'table', (SELECT count(*) FROM payment_codes)),
        ('dim_ratecode', 'table', (SELECT count(*) FROM rate_codes)),
        ('dim_zone', 'table', (SELECT count(*) FROM dim_zone)),
        ('fct_trips', 'table', (SELECT count(*) FROM fact_rows))
) AS models (model, kind, row_count)
