SELECT 1 AS stage_no, 'ingest_prices' AS stage, count(*) AS rows_written FROM bars
UNION ALL SELECT 2, 'ingest_companies', count(*) FROM companies
UNION ALL SELECT 3, 'ingest_property_sales', count(*) FROM sales
UNION ALL SELECT 4, 'derive_daily_returns', count(*) FROM moves
UNION ALL SELECT 5, 'publish_tables', sum(row_count)::BIGINT FROM (${publish_tables})
UNION ALL SELECT 6, 'quality_run', sum(rows_failed)::BIGINT FROM (${quality_run})
UNION ALL SELECT 7, 'dashboard_dataset', count(*) FROM (${dashboard_dataset})
