-- uses: first_arrivals
WITH grid AS (
    SELECT pair, unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts
    FROM first_arrivals
    GROUP BY pair
)
SELECT grid.*, bars.* EXCLUDE (pair, ts), bars.open IS NULL AS missing_bar, bars.ts IS NOT NULL AS has_bar,
       isodow(grid.ts) <= 5 AS on_weekday,
       CASE isodow(grid.ts) WHEN 5 THEN hour(grid.ts) < 22 WHEN 6 THEN false WHEN 7 THEN hour(grid.ts) >= 22
            ELSE true END AS is_trading
FROM grid
LEFT JOIN first_arrivals bars ON bars.pair = grid.pair AND bars.ts = grid.ts
