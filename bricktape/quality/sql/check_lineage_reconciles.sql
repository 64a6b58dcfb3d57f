WITH recorded AS (
    SELECT meta_key, try_cast(regexp_extract(meta_value, '^ *([0-9]{1,15}) *$', 1) AS BIGINT) AS n
    FROM load_meta
), counts AS (
    SELECT (SELECT n FROM recorded WHERE meta_key = 'source_rows') AS source_rows,
           (SELECT n FROM recorded WHERE meta_key = 'dropped_rows') AS dropped_rows,
           (SELECT n FROM recorded WHERE meta_key = 'kept_rows') AS kept_rows,
           (SELECT count(*) FROM sales) AS loaded_rows
)
SELECT *,
       (source_rows IS NULL OR kept_rows <> source_rows - dropped_rows OR kept_rows <> loaded_rows)
           IS TRUE AS failed
FROM counts
