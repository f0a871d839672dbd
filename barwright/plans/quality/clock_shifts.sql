-- uses: merged_rows, priced_bars
WITH trials AS (
    SELECT file_id, pair, close, shift, ts - to_hours(shift) AS ts
    FROM (SELECT *, unnest(generate_series(-12, 14)) AS shift FROM merged_rows)
    WHERE ts IS NOT NULL AND close IS NOT NULL
), votes AS (
    SELECT file_id, pair, shift, count(*) AS n_rows, count(open) AS hits
    FROM trials LEFT JOIN priced_bars USING (pair, ts, close)
    GROUP BY ALL
)
SELECT file_id, pair, n_rows, first(shift ORDER BY hits DESC, abs(shift), shift)::INTEGER AS shift_hours,
       max(hits) AS matches, max(hits) FILTER (shift = 0) AS matches_unshifted,
       matches >= 10 AND matches > 2 * matches_unshifted AS suspect
FROM votes
GROUP BY file_id, pair, n_rows
