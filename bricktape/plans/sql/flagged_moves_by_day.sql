SELECT trade_date, count(*) AS tickers_flagged, string_agg(ticker, '; ' ORDER BY ticker) AS tickers,
       min(100 * daily_return) AS lowest_move_pct, max(100 * daily_return) AS highest_move_pct
FROM return_flags
GROUP BY trade_date
