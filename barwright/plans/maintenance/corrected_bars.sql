-- uses: utc_bars
WITH winners AS (
    SELECT *, fetched_at >= '2025-11-24' AS is_correction, [open, high, low, close, volume] AS measures
    FROM utc_bars
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pair, ts, is_correction ORDER BY fetched_at DESC, bar_id DESC) = 1
)
SELECT pair, ts, bar_id, open, high, low, close, volume,
       CASE WHEN NOT is_correction THEN 'kept'
            WHEN lag(bar_id) OVER loads IS NULL THEN 'inserted'
            WHEN measures IS NOT DISTINCT FROM lag(measures) OVER loads THEN 'unchanged'
            ELSE 'updated' END AS action
FROM winners
WINDOW loads AS (PARTITION BY pair, ts ORDER BY is_correction)
QUALIFY lead(bar_id) OVER loads IS NULL
