-- uses: filled_minutes
SELECT pair, "timestamp", open, high, low, close, volume, source_ts, date_sub('minute', source_ts, ts) AS age_minutes
FROM filled_minutes
WHERE missing_bar
