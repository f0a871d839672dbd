-- uses: clean_bars
SELECT pair, min("timestamp") AS from_ts, max("timestamp") AS to_ts,
       count(*) AS total_rows, count(*) FILTER (missing_bar) AS missing_bars, 'vendor' AS source,
       'Rolling 5-year weekday-only data (Sat/Sun excluded); '
       || 'missing weekday minutes forward-filled and flagged via missing_bar.' AS note
FROM clean_bars
GROUP BY pair
