WITH flags AS (
    SELECT flag.*, sector,
           (SELECT 100 * avg(daily_return) FROM returns
            WHERE trade_date = flag.trade_date AND ticker <> flag.ticker) AS others_pct
    FROM return_flags AS flag JOIN companies USING (ticker)
)
SELECT trade_date, flags.ticker, coalesce(kind, 'UNEXPLAINED') AS kind, what,
       100 * daily_return AS move_pct, volume_x, others_pct,
       move_pct - others_pct AS stock_specific_pct
FROM flags LEFT JOIN market_events AS known
  ON event_date = trade_date
 AND (known.ticker = flags.ticker OR known.sector = flags.sector
      OR coalesce(known.ticker, known.sector) IS NULL)
