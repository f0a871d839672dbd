-- uses: aligned_minutes
SELECT pair, row_number() OVER (PARTITION BY pair ORDER BY ts) AS line_no,
       strftime(ts, '%Y-%m-%dT%H:%M:%SZ') AS "timestamp"
FROM aligned_minutes
WHERE missing_bar
