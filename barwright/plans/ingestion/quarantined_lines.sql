-- uses: checked_lines
SELECT file_id, line_no, pair, reason, line FROM checked_lines WHERE reason IS NOT NULL
