SELECT calendar_date,
       count(ticker) AS tickers_priced,
       (SELECT count(DISTINCT ticker) FROM bars) - count(ticker) AS tickers_missing,
       count(ticker) = 0 AS market_closed
FROM (
    SELECT unnest(generate_series(DATE '2016-09-01', DATE '2017-08-31', INTERVAL 1 DAY))::DATE
        AS calendar_date
)
LEFT JOIN bars ON trade_date = calendar_date
WHERE isodow(calendar_date) <= 5
GROUP BY calendar_date
