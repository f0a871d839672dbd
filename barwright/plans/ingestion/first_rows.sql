-- uses: utc_bars
SELECT pair, row_number() OVER (PARTITION BY pair ORDER BY bar_id)::INTEGER AS row_no,
       bar_id, ts, open, high, low, close, volume
FROM utc_bars
QUALIFY row_no <= 2
