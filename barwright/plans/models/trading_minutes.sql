-- uses: aligned_minutes
SELECT pair, ts, missing_bar,
       row_number() OVER (PARTITION BY pair ORDER BY ts) > 7 * count(*) OVER (PARTITION BY pair) // 10 AS held_out
FROM aligned_minutes
WHERE is_trading
