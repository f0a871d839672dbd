-- uses: utc_bars
WITH changes AS (
    SELECT *, [open, high, low, close, volume] AS measures
    FROM utc_bars
    WHERE ts IS NOT NULL
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY pair, ts ORDER BY fetched_at, bar_id)
)
SELECT pair, ts, (row_number() OVER versions)::INTEGER AS version_no, open, high, low, close, volume,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY pair, ts ORDER BY fetched_at, bar_id)
