-- The cleaned tables and flags that every other statement builds on.
WITH
boroughs(code, name) AS (
    VALUES (1, 'Manhattan'), (2, 'Bronx'), (3, 'Brooklyn'), (4, 'Queens'), (5, 'Staten Island')
),

price_lines AS (
    SELECT line_id,
           regexp_replace(upper(file_name), '\.US\.TXT$', '') AS ticker,
           trade_date,
           if(isfinite(open_price), open_price, NULL) AS open_price,
           if(isfinite(high_price), high_price, NULL) AS high_price,
           if(isfinite(low_price), low_price, NULL) AS low_price,
           if(isfinite(close_price), close_price, NULL) AS close_price,
           volume
    FROM price_files
),

window_lines AS (
    SELECT * FROM price_lines WHERE trade_date BETWEEN DATE '2016-09-01' AND DATE '2017-08-31'
),

bars AS (
    SELECT * EXCLUDE (line_id)
    FROM window_lines
    WHERE close_price > 0 AND ticker IN (SELECT ticker FROM watchlist)
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY line_id) = 1
),

companies AS (
    WITH exported AS (
        SELECT symbol AS ticker, company_name, sector, market_cap
        FROM company_export
        WHERE company_name IS NOT NULL AND sector IS NOT NULL
        QUALIFY row_id = min(row_id) OVER (PARTITION BY symbol)
    ), described AS (
        SELECT * FROM exported
        UNION ALL
        SELECT ticker, manual_name, manual_sector, manual_market_cap
        FROM watchlist ANTI JOIN exported USING (ticker)
    )
    SELECT ticker,
           coalesce(company_name, ticker) AS company_name,
           sector,
           sector AS industry,
           if(isfinite(market_cap), market_cap, NULL) AS market_cap,
           if(is_city_hq = 1, 1, 0) AS is_city_hq
    FROM watchlist JOIN described USING (ticker)
),

moves AS (
    SELECT ticker, trade_date, close_price,
           row_number() OVER days AS bar_no,
           close_price / lag(close_price) OVER days - 1 AS daily_return,
           avg(close_price) OVER (days ROWS 6 PRECEDING) AS mean_of_7,
           avg(close_price) OVER (days ROWS 29 PRECEDING) AS mean_of_30,
           100 * close_price / first_value(close_price) OVER days AS close_index,
           volume / nullif(avg(volume) OVER (days ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), 0)
               AS volume_x
    FROM bars
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
),

returns AS (SELECT * FROM moves WHERE daily_return IS NOT NULL),

return_flags AS (
    WITH centred AS (
        SELECT *, daily_return - median(daily_return) OVER (PARTITION BY ticker) AS deviation
        FROM returns
    )
    SELECT *,
           deviation / nullif(1.4826 * median(abs(deviation)) OVER (PARTITION BY ticker), 0)
               AS robust_z
    FROM centred
    QUALIFY abs(robust_z) > 5
),

-- Every distinct text of an amount or a date that is readable, with its value.
numbers AS (
    SELECT DISTINCT text, try_cast(trim(text, ' ') AS DOUBLE) AS number
    FROM (
        SELECT unnest([sale_price, gross_square_feet, land_square_feet]) AS text FROM rolling_sales
        UNION ALL
        SELECT replace(unnest([sale_price, gross_square_feet]), ',', '') FROM sales_feed
    )
    WHERE regexp_full_match(trim(text, ' '), '[+-]?[0-9]{1,15}(\.[0-9]+)?')
),

dates AS (
    SELECT text, try_cast(head AS DATE) AS day
    FROM (
        SELECT sale_date AS text, left(trim(sale_date, ' '), 10) AS head
        FROM (SELECT sale_date FROM rolling_sales UNION SELECT sale_date FROM sales_feed)
    )
    WHERE regexp_full_match(head, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND head NOT LIKE '0000%'
),

export_rows AS (
    SELECT s.row_id AS sale_id, s.borough AS borough_code, boroughs.name AS borough, block, lot,
           trim(neighborhood, ' ') AS neighborhood,
           trim(building_class_category, ' ') AS building_class_category,
           price.number AS sale_price, dates.day AS sale_date, footage.number AS gross_sqft,
           year_built, strftime(dates.day, '%Y-%m') AS month
    FROM rolling_sales AS s
    LEFT JOIN boroughs ON boroughs.code = s.borough
    LEFT JOIN numbers AS price ON price.text = s.sale_price
    LEFT JOIN numbers AS footage ON footage.text = s.gross_square_feet
    LEFT JOIN dates ON dates.text = s.sale_date
),

market_rows AS (SELECT * FROM export_rows WHERE sale_price >= 10000 AND gross_sqft > 0),

sale_records AS (
    SELECT * EXCLUDE (borough_code), sale_price / gross_sqft AS psf
    FROM market_rows
    WHERE borough IS NOT NULL AND sale_date IS NOT NULL
),

sales AS (
    SELECT * FROM sale_records
    QUALIFY row_number() OVER (
        PARTITION BY borough, block, lot, sale_date, sale_price ORDER BY sale_id) = 1
),

fences AS (
    SELECT borough, building_class_category, count(*) AS peers,
           quantile_cont(log10(psf), 0.25) AS q1,
           quantile_cont(log10(psf), 0.75) AS q3,
           q1 - 3 * (q3 - q1) AS low_fence,
           q3 + 3 * (q3 - q1) AS high_fence
    FROM sales
    WHERE building_class_category IS NOT NULL
    GROUP BY borough, building_class_category
    HAVING count(*) >= 30
),

checked_sales AS (
    SELECT *,
           coalesce(log10(psf) NOT BETWEEN low_fence - 1e-9 AND high_fence + 1e-9, false) AS flagged
    FROM sales LEFT JOIN fences USING (borough, building_class_category)
),

lineage(meta_key, meta_value) AS (
    WITH counts AS (
        SELECT (SELECT count(*) FROM rolling_sales) AS source,
               (SELECT count(*) FROM sale_records) AS usable,
               (SELECT count(*) FROM sales) AS kept
    )
    SELECT 'data_source', 'real'
    UNION ALL SELECT 'source_rows', source::VARCHAR FROM counts
    UNION ALL SELECT 'kept_rows', kept::VARCHAR FROM counts
    UNION ALL SELECT 'dropped_rows', (source - kept)::VARCHAR FROM counts
    UNION ALL SELECT 'duplicate_rows', (usable - kept)::VARCHAR FROM counts
    UNION ALL
    SELECT 'source_rows.' || borough, count(*)::VARCHAR
    FROM export_rows WHERE borough IS NOT NULL GROUP BY borough
),

reit_index AS (
    SELECT month, 100 * level / first_value(level) OVER (ORDER BY month) AS reit_index
    FROM (
        SELECT strftime(trade_date, '%Y-%m') AS month, avg(close_price) AS level
        FROM bars JOIN companies USING (ticker)
        WHERE sector = 'Real Estate'
        GROUP BY ALL
    )
),

property_index AS (
    SELECT month, 100 * avg(psf) / first_value(avg(psf)) OVER (ORDER BY month) AS property_index
    FROM sales GROUP BY month
),

clean_index AS (
    SELECT month, 100 * avg(psf) / first_value(avg(psf)) OVER (ORDER BY month) AS clean_index
    FROM checked_sales WHERE NOT flagged GROUP BY month
),

feed_records AS (
    SELECT record_id, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_day,
           boroughs.name AS borough,
           trim(neighborhood, ' ') AS neighborhood,
           trim(building_class_category, ' ') AS building_class_category,
           price.number AS sale_price, dates.day AS sale_date, footage.number AS gross_sqft,
           try_cast(regexp_extract(year_built, '^ *([0-9]{1,4}) *$', 1) AS INTEGER) AS year_built
    FROM sales_feed AS f
    LEFT JOIN boroughs ON boroughs.code::VARCHAR = f.borough
    LEFT JOIN numbers AS price ON price.text = replace(f.sale_price, ',', '')
    LEFT JOIN numbers AS footage ON footage.text = replace(f.gross_square_feet, ',', '')
    LEFT JOIN dates ON dates.text = f.sale_date
),

feed_sales AS (
    SELECT * FROM feed_records
    WHERE sale_price >= 10000 AND gross_sqft > 0 AND borough IS NOT NULL AND sale_date IS NOT NULL
),

-- What each of three loads from the high-water mark fetches, before repeats are merged.
fetched_feed_sales AS (
    WITH first_load AS (
        SELECT *, 1 AS load_no FROM feed_sales WHERE arrival_day < DATE '2017-09-16'
    ), two_loads AS (
        SELECT * FROM first_load
        UNION ALL
        SELECT *, 2 FROM feed_sales
        WHERE arrival_day < DATE '2017-11-01'
          AND sale_date >= coalesce((SELECT max(sale_date) FROM first_load), sale_date)
    )
    SELECT * FROM two_loads
    UNION ALL
    SELECT *, 3 FROM feed_sales
    WHERE sale_date >= coalesce((SELECT max(sale_date) FROM two_loads), sale_date)
)
