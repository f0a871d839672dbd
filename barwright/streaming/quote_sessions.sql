-- uses: valid_quotes
WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY pair ORDER BY ts) + INTERVAL 300 SECOND, true) AS opens
    FROM valid_quotes
)
SELECT pair, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_quotes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pair ORDER BY ts) AS session_no FROM marked)
GROUP BY pair, session_no
