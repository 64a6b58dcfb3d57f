WITH found(guardrail, violations) AS (
    SELECT 'prices_row_floor', greatest(0, 200 * (SELECT count(*) FROM watchlist) - count(*))
    FROM window_lines
    UNION ALL
    SELECT 'prices_no_nulls', count(*) FROM window_lines WHERE close_price IS NULL
    UNION ALL
    SELECT 'prices_unique', count(*) - count(DISTINCT (ticker, trade_date)) FROM window_lines
    UNION ALL
    SELECT 'prices_known_ticker', count(DISTINCT ticker)
    FROM window_lines ANTI JOIN watchlist USING (ticker)
    UNION ALL
    SELECT 'companies_no_nulls', count(*) FROM company_export
    WHERE symbol IS NULL OR company_name IS NULL OR sector IS NULL
    UNION ALL
    SELECT 'companies_unique', count(*) - count(DISTINCT row(symbol)) FROM company_export
    UNION ALL
    SELECT 'sales_row_floor', greatest(0, 20000 - count(*)) FROM market_rows
    UNION ALL
    SELECT 'sales_no_nulls', count(*) FROM market_rows WHERE borough IS NULL OR sale_date IS NULL
    UNION ALL
    SELECT 'sales_unique',
           count(*) - count(DISTINCT (borough_code, block, lot, sale_date, sale_price))
    FROM market_rows
)
SELECT *, violations = 0 AS passed FROM found
