-- uses: priced_bars
SELECT b.pair, b.ts, ln(b.close / a.close) AS log_return
FROM priced_bars a
JOIN priced_bars b ON a.pair = b.pair AND b.ts = a.ts + INTERVAL 1 MINUTE
