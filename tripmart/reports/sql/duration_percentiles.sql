-- uses: duration_percentiles_exact
SELECT * FROM duration_percentiles_exact ORDER BY trips DESC
