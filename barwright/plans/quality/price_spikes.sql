-- uses: priced_bars
WITH medians AS (
    SELECT pair, ts, close,
           median(close) OVER (PARTITION BY pair ORDER BY ts ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS median_close
    FROM priced_bars
)
SELECT *, 10000 * (close - median_close) / median_close AS deviation_bps
FROM medians
WHERE abs(close - median_close) > 0.005 * median_close
