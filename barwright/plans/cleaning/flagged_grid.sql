-- uses: aligned_minutes
SELECT pair, ts, open, high, low, close, volume, missing_bar, (isodow(ts) - 1)::INTEGER AS day_of_week
FROM aligned_minutes
