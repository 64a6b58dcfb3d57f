WITH paired AS (
    SELECT ticker, daily_return AS own,
           avg(daily_return) OVER (
               PARTITION BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ) AS market
    FROM returns
    QUALIFY market IS NOT NULL
), fitted AS (
    SELECT ticker, count(*) AS days, avg(own) AS mean,
           count(DISTINCT market) > 1 AS market_varies, count(DISTINCT own) > 1 AS own_varies,
           regr_intercept(own, market) AS intercept, regr_slope(own, market) AS slope,
           corr(own, market) AS correlation
    FROM paired GROUP BY ticker HAVING days >= 30
)
SELECT ticker, days,
       if(market_varies, if(own_varies, intercept, mean), NULL) AS alpha,
       if(market_varies, if(own_varies, slope, 0), NULL) AS beta,
       if(market_varies AND own_varies, correlation * correlation, NULL) AS r_squared
FROM fitted
