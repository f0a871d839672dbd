SELECT file_id, pair, label,
       CASE WHEN header IS NULL THEN 'absent' WHEN n_lines = 0 THEN 'empty' ELSE 'loaded' END AS status,
       if(header IS NULL, 0, n_lines) AS n_rows,
       coalesce(len(string_split(header, ',')), 0)::INTEGER AS n_cols,
       regexp_replace(trim(header, ' '), ' *, *', ',', 'g') AS column_names
FROM (
    SELECT *, (SELECT count(*) FROM segment_lines l WHERE l.file_id = f.file_id AND line <> '') AS n_lines
    FROM segment_files f
)
