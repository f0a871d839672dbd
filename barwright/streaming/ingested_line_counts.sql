-- uses: checked_lines
SELECT file_id, pair, count(*) FILTER (reason IS NULL) AS good_rows, count(reason) AS bad_lines,
       min(ts) FILTER (reason IS NULL) AS earliest, max(ts) FILTER (reason IS NULL) AS latest
FROM checked_lines
GROUP BY ALL
