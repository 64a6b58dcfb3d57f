SELECT avg(if(borough <> 'Manhattan', 100, 0)) AS pct_outside_manhattan,
       avg(if(borough <> 'Manhattan'
              AND regexp_matches(building_class_category, '^0[12] '), 100, 0))
           AS pct_outer_borough_1_2_family,
       count(*) FILTER (contains(translate(building_class_category, 'ofice', 'OFICE'), 'OFFICE'))
           AS office_building_sales
FROM sales
