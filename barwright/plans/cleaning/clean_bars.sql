-- uses: filled_minutes
SELECT pair, "timestamp", open, high, low, close, volume, missing_bar FROM filled_minutes
