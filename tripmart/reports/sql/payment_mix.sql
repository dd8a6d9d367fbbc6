-- uses: fact_rows
SELECT service_type, year, payment.description AS payment_desc, rate.description AS ratecode_desc,
       count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY service_type, year) AS trip_share,
       sum(total_amount::DECIMAL(28, 8))::DOUBLE AS revenue_usd,
       coalesce(sum(tip_amount::DECIMAL(28, 8))::DOUBLE, 0) AS tips_usd
FROM fact_rows
LEFT JOIN payment_codes payment USING (payment_type_sk)
LEFT JOIN rate_codes rate USING (ratecode_sk)
GROUP BY service_type, year, payment_desc, ratecode_desc
