SELECT ticker,
       count(*) AS file_lines,
       count(*) - count(trade_date) AS undated_lines,
       min(trade_date) AS first_date,
       max(trade_date) AS last_date,
       count(*) FILTER (in_window) AS window_lines,
       min(trade_date) FILTER (in_window) AS first_window_date,
       max(trade_date) FILTER (in_window) AS last_window_date
FROM (SELECT *, line_id IN (SELECT line_id FROM window_lines) AS in_window FROM price_lines)
GROUP BY ticker
