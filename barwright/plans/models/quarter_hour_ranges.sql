-- uses: priced_bars
SELECT pair, time_bucket(INTERVAL 15 MINUTE, ts) AS block_ts, median(10000 * abs(high - low) / close) AS actual_bps,
       row_number() OVER (PARTITION BY pair ORDER BY block_ts) > 7 * count(*) OVER (PARTITION BY pair) // 10 AS held_out
FROM priced_bars
GROUP BY pair, block_ts
HAVING count(*) >= 5
