-- uses: aligned_minutes
WITH marked AS (
    SELECT *, ts - to_minutes(row_number() OVER (PARTITION BY pair ORDER BY ts)) AS run
    FROM aligned_minutes
    WHERE missing_bar
), gaps AS (
    SELECT pair, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS n_minutes,
           count(*) FILTER (on_weekday) AS weekday_minutes
    FROM marked
    GROUP BY pair, run
)
SELECT *, row_number() OVER (PARTITION BY pair ORDER BY weekday_minutes DESC, gap_start) AS gap_rank FROM gaps
