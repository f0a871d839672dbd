-- uses: first_arrivals=first_arrivals_by_state, clean_bars
WITH states AS (
    SELECT pair.name AS pair, pair.is_new AS is_new, "timestamp",
           struct_pack(open, high, low, close, volume, missing_bar) AS bar
    FROM clean_bars
)
SELECT pair, "timestamp",
       CASE WHEN earlier.bar IS NULL THEN 'insert' WHEN later.bar IS NULL THEN 'delete' ELSE 'update' END AS change,
       unnest(coalesce(later.bar, earlier.bar))
FROM (FROM states WHERE NOT is_new) earlier
FULL JOIN (FROM states WHERE is_new) later USING (pair, "timestamp")
WHERE earlier.bar IS DISTINCT FROM later.bar
