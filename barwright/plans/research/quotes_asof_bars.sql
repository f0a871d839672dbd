-- uses: valid_quotes, priced_bars
SELECT seq, q.pair, q.ts, b.ts AS bar_ts, b.close AS bar_close
FROM valid_quotes q
ASOF LEFT JOIN priced_bars b ON q.pair = b.pair AND q.ts - INTERVAL 60 SECOND >= b.ts
