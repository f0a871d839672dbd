-- uses: first_arrivals=raw_segment_bars, clean_bars
SELECT * FROM clean_bars
