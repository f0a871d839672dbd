-- uses: valid_quotes
SELECT pair, side, date_trunc('minute', q.ts) AS ts,
       first(price ORDER BY q.ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY q.ts, seq) AS close, sum(size) AS volume, count(*) AS n_quotes
FROM valid_quotes q
GROUP BY ALL
