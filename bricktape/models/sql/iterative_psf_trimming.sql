-- Each pass lists the sales that were still there, and which of them it removes.
WITH RECURSIVE passes AS (
    SELECT sale_id, borough, building_class_category, psf, 0 AS pass, false AS removed,
           true AS goes_on
    FROM sales WHERE building_class_category IS NOT NULL
    UNION ALL
    SELECT *, bool_or(removed) OVER () AS goes_on
    FROM (
        SELECT sale_id, borough, building_class_category, psf, pass + 1 AS pass,
               peers >= 30 AND log10(psf) NOT BETWEEN q1 - 3 * (q3 - q1) - 1e-9
                                                  AND q3 + 3 * (q3 - q1) + 1e-9 AS removed
        FROM (
            SELECT * EXCLUDE (removed), count(*) OVER peer_group AS peers,
                   quantile_cont(log10(psf), 0.25) OVER peer_group AS q1,
                   quantile_cont(log10(psf), 0.75) OVER peer_group AS q3
            FROM passes WHERE goes_on AND NOT removed
            WINDOW peer_group AS (PARTITION BY borough, building_class_category)
        )
    )
)
SELECT sale_id, borough, building_class_category, psf, pass AS removed_in_round
FROM passes WHERE removed
