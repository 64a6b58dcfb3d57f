SELECT ticker, unnest((SELECT list(DISTINCT trade_date) FROM bars)) AS trade_date
FROM (SELECT DISTINCT ticker FROM bars)
EXCEPT
SELECT ticker, trade_date FROM bars
