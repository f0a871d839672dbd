-- uses: aligned_minutes
SELECT * REPLACE (
           last_value(open IGNORE NULLS) OVER so_far AS open,
           last_value(high IGNORE NULLS) OVER so_far AS high,
           last_value(low IGNORE NULLS) OVER so_far AS low,
           last_value(close IGNORE NULLS) OVER so_far AS close,
           last_value(volume IGNORE NULLS) OVER so_far AS volume
       ),
       max(ts) FILTER (NOT missing_bar) OVER so_far AS source_ts,
       strftime(ts, '%Y-%m-%dT%H:%M:%SZ') AS "timestamp"
FROM aligned_minutes
WINDOW so_far AS (PARTITION BY pair ORDER BY ts ROWS UNBOUNDED PRECEDING)
QUALIFY on_weekday
