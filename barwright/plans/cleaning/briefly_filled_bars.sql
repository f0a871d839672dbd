-- uses: aligned_minutes
SELECT pair, ts, last_value(COLUMNS(['open', 'high', 'low', 'close', 'volume']) IGNORE NULLS) OVER recent, missing_bar
FROM aligned_minutes
WINDOW recent AS (PARTITION BY pair ORDER BY ts ROWS 5 PRECEDING)
QUALIFY on_weekday
