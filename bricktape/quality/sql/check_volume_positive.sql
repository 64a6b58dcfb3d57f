SELECT line_id, ticker, trade_date, volume FROM window_lines WHERE volume <= 0
