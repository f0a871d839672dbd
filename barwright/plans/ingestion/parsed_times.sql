-- uses: checked_lines
SELECT file_id, line_no, ts_text, form, ts FROM checked_lines WHERE header IS NOT NULL
