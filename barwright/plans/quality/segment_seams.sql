-- uses: merged_rows
WITH files AS (
    SELECT file_id, pair, min(ts) AS earliest, max(ts) AS latest, count(*) FILTER (file_id > owner) AS shadowed_rows
    FROM (SELECT *, min(file_id) OVER (PARTITION BY pair, ts) AS owner FROM merged_rows WHERE ts IS NOT NULL)
    GROUP BY ALL
)
SELECT file_id, pair, earliest, latest,
       max(latest) OVER (PARTITION BY pair ORDER BY earliest, file_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until,
       CASE WHEN covered_until IS NULL THEN 'first' WHEN earliest <= covered_until THEN 'overlap'
            WHEN earliest <= covered_until + INTERVAL 60 SECOND THEN 'contiguous' ELSE 'hole' END AS seam,
       shadowed_rows
FROM files
