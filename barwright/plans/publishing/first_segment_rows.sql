-- uses: merged_rows
SELECT pair, ts, open, high, low, close, volume
FROM merged_rows
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pair, ts ORDER BY file_id, line_no) = 1
