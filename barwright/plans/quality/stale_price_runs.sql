-- uses: priced_bars
WITH flat AS (
    SELECT *, ts - to_minutes(row_number() OVER (PARTITION BY pair, close ORDER BY ts)) AS run
    FROM priced_bars
    WHERE open = high AND high = low AND low = close
)
SELECT pair, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_bars, close AS price
FROM flat
GROUP BY pair, close, run
HAVING count(*) >= 5
