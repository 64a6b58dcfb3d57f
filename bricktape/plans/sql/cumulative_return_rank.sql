WITH gains AS (
    SELECT ticker,
           first_value(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS base,
           (close_price - base) / base AS gain
    FROM bars
    QUALIFY trade_date = max(trade_date) OVER ()
)
SELECT ticker, company_name, 100 * gain AS cumulative_return_pct,
       rank() OVER (ORDER BY gain DESC) AS return_rank
FROM gains JOIN companies USING (ticker)
