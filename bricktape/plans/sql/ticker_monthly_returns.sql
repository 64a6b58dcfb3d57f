SELECT ticker, strftime(trade_date, '%Y-%m') AS month,
       avg(100 * daily_return) AS avg_daily_return_pct,
       min(100 * daily_return) AS worst_day_pct,
       max(100 * daily_return) AS best_day_pct
FROM returns
GROUP BY ALL
