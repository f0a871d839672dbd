-- uses: delivery_stems
WITH expected AS (
    SELECT delivery_id,
           stem || unnest(['.csv', '_gap_summary.txt', '_meta.json', '_missing_timestamps.txt']) AS file_name,
           unnest(['bars', 'gap_summary', 'metadata', 'gap_list']) AS kind
    FROM delivery_stems
)
SELECT delivery_id, file_name, coalesce(kind, 'unexpected') AS kind, size_bytes IS NOT NULL AS present, size_bytes
FROM expected FULL JOIN stored_files USING (delivery_id, file_name)
