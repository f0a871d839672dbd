-- uses: utc_bars, aligned_minutes, filled_minutes
WITH staged AS (
    SELECT pair, 'raw' AS stage, 1 AS one, open, high, low, close, volume FROM utc_bars
    UNION ALL SELECT pair, 'unfilled', 1, open, high, low, close, volume FROM aligned_minutes WHERE on_weekday
    UNION ALL SELECT pair, 'filled', 1, open, high, low, close, volume FROM filled_minutes
)
SELECT pair, stage, count(one) AS n_rows, n_rows - count(open) AS null_open, n_rows - count(high) AS null_high,
       n_rows - count(low) AS null_low, n_rows - count(close) AS null_close, n_rows - count(volume) AS null_volume,
       null_open + null_high + null_low + null_close + null_volume AS null_cells
FROM (SELECT pair, unnest(['raw', 'unfilled', 'filled']) AS stage FROM utc_bars GROUP BY pair)
LEFT JOIN staged USING (pair, stage)
GROUP BY pair, stage
