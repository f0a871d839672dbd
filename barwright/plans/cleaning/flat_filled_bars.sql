-- uses: aligned_minutes
WITH carried AS (
    SELECT *, last_value(if(missing_bar, NULL, close) IGNORE NULLS) OVER (PARTITION BY pair ORDER BY ts) AS prior
    FROM aligned_minutes
)
SELECT pair, ts, if(missing_bar, prior, open) AS open, if(missing_bar, prior, high) AS high,
       if(missing_bar, prior, low) AS low, if(missing_bar, prior, close) AS close,
       if(missing_bar, 0, volume) AS volume, missing_bar
FROM carried
WHERE on_weekday
