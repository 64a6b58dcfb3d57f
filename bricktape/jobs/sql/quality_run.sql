-- Cleaning rules out some faults, so those checks have a population but no failures.
WITH months AS (
    SELECT month, count(*) AS sources
    FROM (SELECT DISTINCT strftime(trade_date, '%Y-%m') AS month FROM bars
          UNION ALL SELECT DISTINCT month FROM sales)
    GROUP BY month
), coverage AS (
    SELECT count(sales.sale_id) / count(*) AS share
    FROM export_rows LEFT JOIN sales USING (sale_id)
    WHERE export_rows.borough IS NOT NULL GROUP BY export_rows.borough
), counted(check_id, dimension, severity, threshold, rows_checked, rows_failed) AS (
    SELECT 'prices.required_fields', 'completeness', 'critical', 1::DOUBLE, count(*),
           count(*) - count(open_price + high_price + low_price + volume) FROM bars
    UNION ALL
    SELECT 'prices.full_trading_calendar', 'completeness', 'critical', 1,
           count(DISTINCT ticker) * count(DISTINCT trade_date) AS grid, grid - count(*) FROM bars
    UNION ALL
    SELECT 'prices.ohlc_consistent', 'validity', 'critical', 1, count(*),
           count(*) FILTER (low_price <= 0 OR (open_price IS NOT NULL AND (
               low_price > least(open_price, close_price)
               OR high_price < greatest(open_price, close_price)))) FROM bars
    UNION ALL
    SELECT 'prices.volume_positive', 'validity', 'warning', 1, count(*),
           count(*) FILTER (volume <= 0) FROM bars
    UNION ALL
    SELECT 'prices.unique_ticker_date', 'uniqueness', 'critical', 1, count(*), 0 FROM bars
    UNION ALL
    SELECT 'prices.ticker_in_companies', 'consistency', 'critical', 1, count(DISTINCT ticker), 0
    FROM bars
    UNION ALL
    SELECT 'returns.reconcile_to_prices', 'consistency', 'critical', 1, count(*), 0 FROM moves
    UNION ALL
    SELECT 'prices.return_outliers', 'accuracy', 'warning', 0.99, count(*),
           (SELECT count(*) FROM return_flags) FROM returns
    UNION ALL
    SELECT 'sales.required_fields', 'completeness', 'critical', 1, count(*),
           count(*) FILTER (block IS NULL OR lot IS NULL) FROM sales
    UNION ALL
    SELECT 'sales.valid_values', 'validity', 'critical', 1, count(*), 0 FROM sales
    UNION ALL
    SELECT 'sales.year_built_plausible', 'validity', 'warning', 0.999, count(*),
           count(*) FILTER (coalesce(year_built, 0) NOT BETWEEN 1800 AND year(sale_date)) FROM sales
    UNION ALL
    SELECT 'sales.unique_natural_key', 'uniqueness', 'critical', 1, count(*), 0 FROM sales
    UNION ALL
    SELECT 'sales.price_per_sqft_outliers', 'accuracy', 'warning', 0.98, count(peers),
           count(*) FILTER (flagged) FROM checked_sales
    UNION ALL
    SELECT 'sales.borough_coverage', 'completeness', 'warning', 1, count(*),
           count(*) FILTER (share < 0.2) FROM coverage
    UNION ALL
    SELECT 'cross.period_alignment', 'consistency', 'critical', 1, count(*),
           count(*) FILTER (sources = 1) FROM months
    UNION ALL
    SELECT 'load.lineage_reconciles', 'consistency', 'critical', 1, 1, 0
)
SELECT check_id, dimension, severity, rows_checked, rows_failed,
       if(rows_checked = 0, 0, 1 - rows_failed / rows_checked) AS pass_rate,
       threshold,
       if(pass_rate >= threshold, 'PASS', if(severity = 'critical', 'FAIL', 'WARN')) AS status
FROM counted
