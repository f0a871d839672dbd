-- uses: priced_bars
WITH paths AS (
    SELECT e.pair, e.ts, e.close AS entry_price, p.ts AS exit_ts, p.close AS exit_close,
           p.high >= 1.001::DOUBLE * e.close AS above, p.low <= 0.999::DOUBLE * e.close AS below,
           count(p.ts) OVER (PARTITION BY e.pair, e.ts ORDER BY p.ts) AS bars_held
    FROM priced_bars e
    LEFT JOIN priced_bars p ON p.pair = e.pair AND p.ts > e.ts AND p.ts <= e.ts + INTERVAL 240 MINUTE
)
SELECT pair, ts, entry_price,
       CASE WHEN exit_ts IS NULL THEN 'no_data' WHEN above AND below THEN 'both'
            WHEN above THEN 'upper' WHEN below THEN 'lower' ELSE 'timeout' END AS outcome,
       exit_ts, exit_close, bars_held
FROM paths
WINDOW trade AS (PARTITION BY pair, ts)
QUALIFY bars_held = coalesce(min(bars_held) FILTER (above OR below) OVER trade, max(bars_held) OVER trade)
