-- uses: explained_minutes
WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY pair ORDER BY ts) + INTERVAL 60 MINUTE, true) AS opens
    FROM explained_minutes
    WHERE cause IN ('null_open', 'unexplained')
)
SELECT pair, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_missing
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pair ORDER BY ts) AS request_no FROM marked)
GROUP BY pair, request_no
