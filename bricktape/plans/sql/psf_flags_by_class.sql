SELECT *, 100 * flagged / sales AS flagged_pct
FROM (
    SELECT building_class_category, count(*) AS sales, count(*) FILTER (flagged) AS flagged
    FROM checked_sales GROUP BY ALL
)
WHERE sales >= 100
ORDER BY flagged_pct DESC, building_class_category NULLS LAST
LIMIT 10
