SELECT sector, count(DISTINCT ticker) AS tickers,
       100 * avg(daily_return) AS avg_daily_return_pct,
       252 * avg_daily_return_pct AS annualized_pct
FROM returns JOIN companies USING (ticker)
WHERE is_city_hq = 1
GROUP BY sector
