-- uses: priced_bars
SELECT pair, date_trunc('hour', ts) AS hour_ts, count(*) AS n_bars, median(10000 * abs(high - low) / close) AS range_bps
FROM priced_bars
GROUP BY ALL
HAVING n_bars >= 10
