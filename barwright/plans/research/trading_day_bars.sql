-- uses: priced_bars
SELECT pair, local_time::DATE + (hour(local_time) >= 17)::INTEGER AS trading_date,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       coalesce(sum(volume) FILTER (isfinite(volume) AND volume >= 0), 0) AS volume, count(*) AS n_bars
FROM (SELECT *, ts AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS local_time FROM priced_bars)
GROUP BY ALL
