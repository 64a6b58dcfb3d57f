SELECT 'daily_prices' AS table_name, count(*) AS row_count,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM bars
UNION ALL SELECT 'daily_returns', count(*), min(trade_date), max(trade_date) FROM moves
UNION ALL SELECT 'property_sales', count(*), min(sale_date), max(sale_date) FROM sales
UNION ALL SELECT 'companies', count(*), NULL, NULL FROM companies
UNION ALL SELECT 'load_meta', count(*), NULL, NULL FROM lineage
