WITH steps(dataset, step_no, step, rows_after) AS (
    SELECT 'prices', 0, NULL, count(*) FROM price_lines
    UNION ALL
    SELECT 'prices', 1, 'watchlist', count(*) FROM price_lines JOIN watchlist USING (ticker)
    UNION ALL
    SELECT 'prices', 2, 'window', count(*) FROM window_lines JOIN watchlist USING (ticker)
    UNION ALL
    SELECT 'prices', 3, 'usable', count(*) FROM window_lines JOIN watchlist USING (ticker)
    WHERE close_price > 0
    UNION ALL SELECT 'prices', 4, 'unique', count(*) FROM bars
    UNION ALL SELECT 'sales', 0, NULL, count(*) FROM rolling_sales
    UNION ALL SELECT 'sales', 1, 'market', count(*) FROM market_rows
    UNION ALL SELECT 'sales', 2, 'usable', count(*) FROM sale_records
    UNION ALL SELECT 'sales', 3, 'unique', count(*) FROM sales
)
SELECT dataset, step_no, step,
       lag(rows_after) OVER (PARTITION BY dataset ORDER BY step_no) AS rows_before,
       rows_after,
       rows_before - rows_after AS dropped,
       if(rows_before = 0, 0, 100 * dropped / rows_before) AS dropped_pct
FROM steps
QUALIFY rows_before IS NOT NULL
