SELECT ticker, count(*) AS trading_days, min(trade_date) AS first_day, max(trade_date) AS last_day,
       (SELECT count(DISTINCT trade_date) FROM bars) - count(*) AS days_short
FROM bars
GROUP BY ticker
