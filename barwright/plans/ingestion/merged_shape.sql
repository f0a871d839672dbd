-- uses: named_headers, merged_rows
WITH first_seen AS (
    SELECT *
    FROM (SELECT pair, file_id, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM named_headers)
    QUALIFY row_number() OVER (PARTITION BY pair, name ORDER BY file_id, place) = 1
), names AS (
    SELECT pair, count(*)::INTEGER AS n_cols, string_agg(name, ',' ORDER BY file_id, place) AS column_names
    FROM first_seen
    GROUP BY pair
), ends AS (
    SELECT pair, count(*) AS n_rows,
           first(ts ORDER BY file_id, line_no) AS first_ts, last(ts ORDER BY file_id, line_no) AS last_ts
    FROM merged_rows
    GROUP BY pair
)
SELECT pair, n_files, coalesce(n_rows, 0) AS n_rows, n_cols, column_names, first_ts, last_ts
FROM (SELECT pair, count(header) AS n_files FROM named_headers GROUP BY pair)
JOIN names USING (pair)
LEFT JOIN ends USING (pair)
