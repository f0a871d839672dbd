-- Each file with the common names of its header's columns.
SELECT *, [CASE WHEN name = 'UTC' THEN 'timestamp'
                WHEN name IN ('Open', 'High', 'Low', 'Close', 'Volume') THEN lower(name)
                ELSE name END
           FOR name IN [trim(part, ' ') FOR part IN string_split(header, ',')]] AS names
FROM segment_files
