WITH delivered AS (
    SELECT DISTINCT record_id, arrival_day, sale_date FROM feed_sales
), marks AS (
    SELECT arrival_day,
           (SELECT max(sale_date) FROM delivered WHERE arrival_day < days.arrival_day) AS mark
    FROM (SELECT DISTINCT arrival_day FROM delivered) AS days
)
SELECT arrival_day, count(*) AS records,
       avg(arrival_day - sale_date) AS avg_lag_days,
       max(arrival_day - sale_date)::INTEGER AS max_lag_days,
       mark, count(*) FILTER (sale_date < mark) AS behind_mark
FROM delivered JOIN marks USING (arrival_day)
GROUP BY arrival_day, mark
