-- uses: utc_messages
SELECT ['month', 'pair', NULL, 'all'][grouping(b.pair, b.month) + 1] AS grain,
       coalesce(b.pair, '*') AS pair, coalesce(b.month, '*') AS period,
       count(*) AS n_rows, count(DISTINCT (b.pair, date_trunc('minute', ts))) AS approx_bars
FROM (SELECT *, strftime(ts, '%Y-%m') AS month FROM utc_messages) b
WHERE ts IS NOT NULL AND side = 'bid' AND isfinite(price) AND price > 0
GROUP BY ROLLUP (b.pair, b.month)
HAVING n_rows > 0
