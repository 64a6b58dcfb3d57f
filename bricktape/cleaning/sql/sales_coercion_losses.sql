WITH amounts(source_table, column_name, text) AS (
    SELECT 'rolling_sales', 'sale_price', sale_price FROM rolling_sales
    UNION ALL SELECT 'rolling_sales', 'gross_square_feet', gross_square_feet FROM rolling_sales
    UNION ALL SELECT 'rolling_sales', 'land_square_feet', land_square_feet FROM rolling_sales
    UNION ALL SELECT 'sales_feed', 'sale_price', replace(sale_price, ',', '') FROM sales_feed
    UNION ALL
    SELECT 'sales_feed', 'gross_square_feet', replace(gross_square_feet, ',', '') FROM sales_feed
), listed(source_table, column_name) AS (
    VALUES ('rolling_sales', 'sale_price'), ('rolling_sales', 'gross_square_feet'),
           ('rolling_sales', 'land_square_feet'),
           ('sales_feed', 'sale_price'), ('sales_feed', 'gross_square_feet')
)
SELECT source_table, column_name,
       count(amounts.column_name) AS total_rows,
       total_rows - count(text) AS null_before,
       count(number) AS readable,
       count(text) - count(number) AS lost
FROM listed LEFT JOIN amounts USING (source_table, column_name) LEFT JOIN numbers USING (text)
GROUP BY source_table, column_name
