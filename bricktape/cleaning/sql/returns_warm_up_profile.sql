SELECT ticker, count(*) AS bars, 1::BIGINT AS daily_return_nulls,
       least(count(*), 6) AS ma_7_nulls, least(count(*), 29) AS ma_30_nulls
FROM bars
GROUP BY ticker
