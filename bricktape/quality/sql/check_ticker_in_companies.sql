SELECT ticker, count(*) AS price_rows
FROM window_lines ANTI JOIN company_export ON symbol = ticker
GROUP BY ticker
