WITH market_days AS (
    SELECT trade_date
    FROM returns LEFT JOIN return_flags USING (ticker, trade_date)
    GROUP BY trade_date
    HAVING count(robust_z) >= 3 AND 20 * count(robust_z) >= count(*)
)
SELECT ticker, trade_date, daily_return, volume_x,
       CASE WHEN trade_date IN (SELECT trade_date FROM market_days) THEN 'market day'
            WHEN volume_x >= 2 THEN 'heavy volume'
            WHEN EXISTS (
                SELECT * FROM return_flags
                WHERE ticker = flag.ticker AND abs(bar_no - flag.bar_no) = 1
                  AND daily_return * flag.daily_return < 0) THEN 'reverting'
            ELSE 'unclear' END AS verdict
FROM return_flags AS flag
