SELECT * EXCLUDE (volume)
FROM window_lines
WHERE low_price <= 0
   OR (open_price + close_price IS NOT NULL
       AND (low_price > open_price OR low_price > close_price
            OR high_price < open_price OR high_price < close_price))
