-- The vendor's bars with zone-free UTC times, and NaN as null.
SELECT bar_id, pair, make_timestamp(epoch_us(ts)) AS ts,
       if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
       if(isnan(close), NULL, close) AS close, if(isnan(volume), NULL, volume) AS volume,
       download_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at
FROM vendor_bars
