-- uses: checked_lines
SELECT file_id, line_no, pair, ts, open, high, low, close, volume FROM checked_lines WHERE reason IS NULL
