WITH recorded AS (
    SELECT month, count(*) AS records,
           100 * avg(psf) / first_value(avg(psf)) OVER (ORDER BY month) AS index_with_duplicates
    FROM sale_records GROUP BY month
), kept AS (
    SELECT month, count(*) AS sales FROM sales GROUP BY month
)
SELECT month, sales, records - sales AS duplicates, index_with_duplicates,
       property_index AS index_without_duplicates
FROM recorded JOIN kept USING (month) JOIN property_index USING (month)
