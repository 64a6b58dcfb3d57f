SELECT line_id, ticker, trade_date,
       (5 - list_count([open_price, high_price, low_price, close_price, volume]))::INTEGER
           AS missing_fields
FROM window_lines
WHERE missing_fields > 0
