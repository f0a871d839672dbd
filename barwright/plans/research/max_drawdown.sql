-- uses: priced_bars
WITH troughs AS (
    SELECT pair, peak, (peak - close) / peak AS drawdown, ts AS trough_ts
    FROM (SELECT *, max(close) OVER (PARTITION BY pair ORDER BY ts) AS peak FROM priced_bars)
    QUALIFY row_number() OVER (PARTITION BY pair ORDER BY drawdown DESC, ts) = 1
)
SELECT pair, drawdown, min(ts) FILTER (close = peak) AS peak_ts, trough_ts,
       min(ts) FILTER (ts > trough_ts AND close >= peak) AS recovered_ts
FROM troughs JOIN priced_bars USING (pair)
GROUP BY ALL
