SELECT sector, period_label, count(*) AS tickers,
       avg(100 * (at_end.close_price - at_start.close_price) / at_start.close_price)
           AS avg_return_pct
FROM study_periods
JOIN bars AS at_start ON at_start.trade_date = start_day
JOIN bars AS at_end ON at_end.trade_date = end_day AND at_end.ticker = at_start.ticker
JOIN companies ON companies.ticker = at_start.ticker
WHERE sector IN ('Real Estate', 'Financials')
GROUP BY ALL
