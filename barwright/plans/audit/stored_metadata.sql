-- uses: delivery_stems
WITH documents AS (
    SELECT d.delivery_id, file_name,
           CASE WHEN json_valid(content) AND ltrim(content, e' \t\r\n') LIKE '{%' THEN content END AS doc
    FROM delivery_stems d
    LEFT JOIN stored_files f ON f.delivery_id = d.delivery_id AND file_name = stem || '_meta.json'
), members AS (
    SELECT *,
           [if(json_type(doc, key) = 'VARCHAR', json_extract_string(doc, key), NULL)
            FOR key IN ['$.pair', '$.from', '$.to', '$.source']] AS texts,
           [if(json_type(doc, key) IN ('BIGINT', 'UBIGINT'), try_cast(json_extract_string(doc, key) AS BIGINT), NULL)
            FOR key IN ['$.total_rows', '$.missing_bars']] AS counts
    FROM documents
)
SELECT delivery_id,
       CASE WHEN file_name IS NULL THEN 'absent' WHEN doc IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
       texts[1] AS meta_pair, texts[2] AS from_ts, texts[3] AS to_ts,
       counts[1] AS total_rows, counts[2] AS missing_bars, texts[4] AS source
FROM members
