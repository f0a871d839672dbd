-- uses: named_headers
WITH files AS (SELECT *, ['timestamp', 'open', 'high', 'low', 'close', 'volume'] AS wanted FROM named_headers),
faults AS (
    SELECT *,
           [name FOR name IN wanted IF NOT list_contains(names, name)] AS missing,
           [name FOR name, i IN wanted IF list_position(names, name) <> i] AS misplaced,
           [name FOR name, i IN names IF NOT list_contains(wanted, name) OR list_position(names, name) < i] AS extra,
           (SELECT count(*) FROM segment_lines l
            WHERE l.file_id = files.file_id AND line <> '' AND len(string_split(line, ',')) <> len(names)) AS ragged
    FROM files
)
SELECT file_id, pair,
       CASE WHEN header IS NULL THEN 'absent' WHEN header = array_to_string(wanted, ',') THEN 'exact'
            WHEN names = wanted THEN 'renamed' WHEN list_sort(names) = list_sort(wanted) THEN 'reordered'
            ELSE 'different' END AS layout,
       if(header IS NULL, NULL, coalesce(array_to_string(missing, ','), '')) AS missing_names,
       if(header IS NULL, NULL, coalesce(array_to_string(misplaced, ','), '')) AS misplaced_names,
       if(header IS NULL, NULL, coalesce(array_to_string(extra, ','), '')) AS extra_names,
       if(header IS NULL, NULL, ragged) AS ragged_lines
FROM faults
