WITH leaders AS (
    SELECT ticker FROM companies WHERE sector = 'Real Estate'
    ORDER BY market_cap DESC NULLS LAST, ticker LIMIT 3
), correlations AS (
    SELECT own.ticker AS reit, other.ticker,
           if(count(DISTINCT own.daily_return) > 1 AND count(DISTINCT other.daily_return) > 1,
              corr(own.daily_return, other.daily_return), NULL) AS correlation
    FROM returns AS own JOIN returns AS other USING (trade_date)
    WHERE own.ticker IN (SELECT ticker FROM leaders) AND other.ticker <> own.ticker
    GROUP BY own.ticker, other.ticker
)
SELECT reit, sector AS vs_sector, count(correlation) AS pairs, avg(correlation) AS avg_correlation
FROM correlations JOIN companies USING (ticker)
GROUP BY ALL
