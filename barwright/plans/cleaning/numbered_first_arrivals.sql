-- uses: utc_bars
WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY pair, ts) AS copies
    FROM utc_bars
    QUALIFY bar_id = min(bar_id) OVER (PARTITION BY pair, ts)
)
SELECT pair, row_number() OVER (PARTITION BY pair ORDER BY ts NULLS LAST) AS row_no,
       ts, bar_id, open, high, low, close, volume, copies
FROM winners
