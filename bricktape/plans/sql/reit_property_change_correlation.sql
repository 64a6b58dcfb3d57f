WITH levels AS (
    SELECT month, reit_index,
           unnest(['all sales', 'quality flags removed']) AS property_series,
           unnest([property_index, clean_index]) AS level
    FROM reit_index JOIN property_index USING (month) JOIN clean_index USING (month)
), changes AS (
    SELECT property_series,
           reit_index / lag(reit_index) OVER months - 1 AS stocks,
           level / lag(level) OVER months - 1 AS property
    FROM levels
    WINDOW months AS (PARTITION BY property_series ORDER BY month)
    QUALIFY stocks IS NOT NULL
)
SELECT property_series, count(*) AS monthly_changes,
       if(least(stddev_pop(stocks), stddev_pop(property)) > 1e-13, corr(stocks, property), NULL)
           AS correlation
FROM changes
GROUP BY property_series
