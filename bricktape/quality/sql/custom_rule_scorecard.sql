WITH counted(check_id, severity, threshold, rows_checked, rows_failed) AS (
    SELECT 'events.dated', 'critical', 1::DOUBLE, count(*), count(*) FILTER (event_date IS NULL)
    FROM market_events
    UNION ALL
    SELECT 'companies.cap_known', 'warning', 0.95, count(*),
           count(*) - count(*) FILTER (isfinite(market_cap) AND market_cap > 0)
    FROM company_export
    UNION ALL
    SELECT 'sales.parcel_known', 'warning', 0.9999, count(*),
           count(*) FILTER (block IS NULL OR lot IS NULL)
    FROM rolling_sales
    UNION ALL
    SELECT 'prices.open_interest', 'critical', 1, count(*), count(*) FILTER (open_int < 0)
    FROM price_files WHERE open_int <> 0
)
SELECT check_id, severity, rows_checked, rows_failed,
       if(rows_checked = 0, 0, 1 - rows_failed / rows_checked) AS pass_rate,
       threshold,
       if(pass_rate >= threshold, 'PASS', if(severity = 'critical', 'FAIL', 'WARN')) AS status
FROM counted
