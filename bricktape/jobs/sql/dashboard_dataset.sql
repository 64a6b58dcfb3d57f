WITH sizes AS (
    SELECT (SELECT count(*) FROM rolling_sales) AS source, (SELECT count(*) FROM sales) AS kept
)
SELECT 'kpi' AS panel, 'tickers' AS series, '' AS point, count(*)::DOUBLE AS amount FROM companies
UNION ALL SELECT 'kpi', 'days', '', count(DISTINCT trade_date) FROM bars
UNION ALL SELECT 'kpi', 'valid', '', kept FROM sizes
UNION ALL SELECT 'kpi', 'junk', '', source - kept FROM sizes
UNION ALL SELECT 'kpi', 'pct_junk', '', 100 * (source - kept) / greatest(source, 1) FROM sizes
UNION ALL
SELECT 'reit_index', ticker, trade_date::VARCHAR, close_index
FROM moves JOIN companies USING (ticker) WHERE sector = 'Real Estate'
UNION ALL SELECT 'psf_by_borough', 'psf', borough, avg(psf) FROM sales GROUP BY borough
UNION ALL SELECT 'psf_by_borough', 'sales', borough, count(*) FROM sales GROUP BY borough
UNION ALL SELECT 'monthly_volume', 'sales', month, count(*) FROM sales GROUP BY month
UNION ALL
SELECT 'reit_vs_property', unnest(['reit_index', 'property_index']), month,
       unnest([reit_index, property_index])
FROM reit_index JOIN property_index USING (month)
UNION ALL
SELECT 'sector_returns', unnest(['avg_daily_return_pct', 'tickers']), sector,
       unnest([100 * avg(daily_return), count(DISTINCT ticker)])
FROM returns JOIN companies USING (ticker) WHERE is_city_hq = 1 GROUP BY sector
