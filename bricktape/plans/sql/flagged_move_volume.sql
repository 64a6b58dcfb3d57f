SELECT if(robust_z IS NULL, 'every other day', 'flagged move') AS days,
       count(*) AS n,
       avg(moves.volume_x) AS avg_volume_x,
       avg(if(moves.volume_x >= 2, 100, 0)) AS pct_at_2x_or_more
FROM moves LEFT JOIN return_flags USING (ticker, trade_date)
WHERE moves.volume_x IS NOT NULL
GROUP BY ALL
