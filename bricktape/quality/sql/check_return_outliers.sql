SELECT ticker, trade_date, daily_return, robust_z FROM return_flags
