SELECT *,
       100 * avg_psf / first_value(avg_psf) OVER (PARTITION BY segment ORDER BY month)
           AS price_index
FROM (
    SELECT CASE WHEN contains(translate(building_class_category, 'ofice', 'OFICE'), 'OFFICE')
                    THEN 'office'
                WHEN regexp_matches(building_class_category, '^0[12] ') THEN 'house'
                ELSE 'other' END AS segment,
           month, count(*) AS sales, avg(psf) AS avg_psf
    FROM checked_sales WHERE NOT flagged GROUP BY ALL
)
