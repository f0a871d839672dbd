-- uses: first_arrivals=published_or_vendor_bars, filled_minutes
SELECT pair, "timestamp", open, high, low, close, volume, missing_bar, if(missing_bar, 'filled', source) AS origin
FROM filled_minutes
