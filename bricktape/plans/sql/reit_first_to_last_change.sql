SELECT ticker, company_name,
       first(close_price ORDER BY trade_date) AS first_close,
       last(close_price ORDER BY trade_date) AS last_close,
       100 * (last_close - first_close) / first_close AS pct_change
FROM bars JOIN companies USING (ticker)
WHERE sector = 'Real Estate'
GROUP BY ticker, company_name
