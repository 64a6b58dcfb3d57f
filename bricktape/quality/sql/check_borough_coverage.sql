SELECT borough,
       count(*) AS source_rows,
       count(*) FILTER (sale_id IN (SELECT sale_id FROM sales)) AS kept_rows,
       count(*) FILTER (sale_id IN (SELECT sale_id FROM sales)) / count(*) AS share,
       count(*) FILTER (sale_id IN (SELECT sale_id FROM sales)) / count(*) < 0.2 AS failed
FROM export_rows
WHERE borough IS NOT NULL
GROUP BY borough
