SELECT ticker, trade_date, daily_return, robust_z
FROM return_flags
ORDER BY abs(robust_z) DESC, ticker, trade_date
LIMIT 25
