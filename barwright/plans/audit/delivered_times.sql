-- The delivered rows with NaN as null, and with ts set where the time text is well-formed.
SELECT delivery_id, line_no, ts_text,
       if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
       if(isnan(close), NULL, close) AS close, if(isnan(volume), NULL, volume) AS volume,
       missing_bar, CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = ts_text THEN parsed END AS ts
FROM (SELECT *, try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') AS parsed FROM delivered_bars)
