-- uses: aligned_minutes, valid_quotes
SELECT m.pair, m.ts, first(price ORDER BY q.ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY q.ts, seq) AS close, sum(size) AS volume, count(*) AS n_quotes
FROM valid_quotes q
ASOF JOIN aligned_minutes m ON q.pair = m.pair AND q.ts >= m.ts
WHERE side = 'bid' AND missing_bar AND q.ts < m.ts + INTERVAL 1 MINUTE
GROUP BY ALL
