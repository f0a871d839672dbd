-- uses: first_arrivals=first_segment_rows, clean_bars
SELECT * FROM clean_bars
