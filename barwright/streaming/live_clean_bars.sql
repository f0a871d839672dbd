-- uses: first_arrivals=accepted_bars, filled_minutes
SELECT pair, ts, open, high, low, close, volume, missing_bar FROM filled_minutes
