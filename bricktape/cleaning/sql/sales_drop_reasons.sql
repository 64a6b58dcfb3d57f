WITH reasons(reason, matching_rows) AS (
    SELECT 'price_missing', count(*) FROM export_rows WHERE sale_price IS NULL
    UNION ALL
    SELECT 'price_zero', count(*) FROM export_rows WHERE sale_price = 0
    UNION ALL
    SELECT 'price_nominal', count(*) FROM export_rows WHERE sale_price > 0 AND sale_price < 10000
    UNION ALL
    SELECT 'footage_missing_or_zero', count(*) FROM export_rows WHERE coalesce(gross_sqft, 0) = 0
)
SELECT *, 100 * matching_rows / (SELECT nullif(count(*), 0) FROM rolling_sales) AS pct FROM reasons
