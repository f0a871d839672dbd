-- uses: utc_bars
SELECT pair, ts, open, high, low, close, volume
FROM utc_bars
WHERE ts = date_trunc('minute', ts)
QUALIFY coalesce(ts > max(ts) OVER (PARTITION BY pair ORDER BY bar_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
