SELECT ticker, trade_date, count(*) AS copies FROM window_lines GROUP BY ALL HAVING copies > 1
