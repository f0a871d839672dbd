-- uses: filled_minutes
SELECT pair, interval_minutes, time_bucket(to_minutes(interval_minutes), m.ts) AS ts,
       arg_min(open, m.ts) FILTER (NOT missing_bar) AS open, max(high) FILTER (NOT missing_bar) AS high,
       min(low) FILTER (NOT missing_bar) AS low, arg_max(close, m.ts) FILTER (NOT missing_bar) AS close,
       coalesce(sum(volume) FILTER (NOT missing_bar), 0) AS volume,
       count(*) FILTER (NOT missing_bar) AS real_bars, count(*) FILTER (missing_bar) AS filled_bars
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS interval_minutes FROM filled_minutes) m
GROUP BY ALL
