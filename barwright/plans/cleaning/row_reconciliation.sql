-- uses: utc_bars, aligned_minutes
WITH fates AS (
    SELECT pair, CASE
        WHEN ts IS NULL THEN 'undated'
        WHEN bar_id > min(bar_id) OVER (PARTITION BY pair, ts) THEN 'duplicate'
        WHEN (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY pair))) % 60000000 <> 0 THEN 'off_grid'
        WHEN isodow(ts) > 5 THEN 'weekend'
        WHEN open IS NULL THEN 'null_open'
        ELSE 'real' END AS fate
    FROM utc_bars
    UNION ALL
    SELECT pair, if(has_bar, 'present', 'added') FROM aligned_minutes WHERE on_weekday
)
SELECT pair, count(*) FILTER (fate NOT IN ('present', 'added')) AS raw_rows,
       count(*) FILTER (fate = 'undated') AS undated, count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'off_grid') AS off_grid, count(*) FILTER (fate = 'weekend') AS weekend,
       count(*) FILTER (fate = 'null_open') AS null_open, count(*) FILTER (fate = 'real') AS delivered_real,
       count(*) FILTER (fate = 'added') AS added_rows,
       count(*) FILTER (fate IN ('present', 'added')) AS delivered_rows
FROM fates
GROUP BY pair
