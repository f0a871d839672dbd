-- uses: aligned_minutes
SELECT pair, strftime(ts, '%Y-%m-%dT%H:%M:%SZ') AS "timestamp", open, high, low, close, volume, missing_bar
FROM aligned_minutes
WHERE on_weekday
