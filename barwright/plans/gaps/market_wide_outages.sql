-- uses: aligned_minutes
WITH out_minutes AS (
    SELECT ts, count(*) FILTER (missing_bar) AS missing
    FROM aligned_minutes
    WHERE is_trading AND ts = date_trunc('minute', ts)
    GROUP BY ts
    HAVING count(*) >= 3 AND 5 * missing >= 4 * count(*)
)
SELECT min(ts) AS outage_start, max(ts) AS outage_end, count(*) AS n_minutes, max(missing) AS peak_missing
FROM (SELECT *, ts - to_minutes(row_number() OVER (ORDER BY ts)) AS run FROM out_minutes)
GROUP BY run
