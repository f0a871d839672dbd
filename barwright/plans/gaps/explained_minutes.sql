-- uses: aligned_minutes
SELECT pair, ts, CASE
    WHEN NOT on_weekday THEN 'weekend'
    WHEN isodow(ts) = 5 AND hour(ts) >= 22 THEN 'friday_close'
    WHEN EXISTS (
        FROM market_closures
        WHERE epoch_us(start_ts) <= epoch_us(ts) AND epoch_us(ts) < epoch_us(end_ts)
          AND (currency IS NULL OR currency IN (left(pair, 3), right(pair, 3)))
    ) THEN 'closure'
    WHEN has_bar THEN 'null_open'
    ELSE 'unexplained' END AS cause
FROM aligned_minutes
WHERE missing_bar
