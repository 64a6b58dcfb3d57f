SELECT month, if(sold.month IS NULL, 'prices only', 'sales only') AS side
FROM (SELECT DISTINCT strftime(trade_date, '%Y-%m') AS month FROM bars) AS priced
FULL JOIN (SELECT DISTINCT month FROM sales) AS sold USING (month)
WHERE priced.month IS NULL OR sold.month IS NULL
