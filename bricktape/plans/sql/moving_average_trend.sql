SELECT *,
       short_vs_long <> lag(short_vs_long, 1, 'below')
           OVER (PARTITION BY ticker ORDER BY trade_date) AS crossed
FROM (
    SELECT ticker, trade_date, close_price, mean_of_7 AS ma_7, mean_of_30 AS ma_30,
           if(ma_7 - ma_30 > 1e-9 * ma_30, 'above', 'below') AS short_vs_long
    FROM moves
)
