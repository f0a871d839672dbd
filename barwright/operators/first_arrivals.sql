-- uses: utc_bars
SELECT pair, ts, open, high, low, close, volume
FROM utc_bars
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pair, ts ORDER BY bar_id) = 1
