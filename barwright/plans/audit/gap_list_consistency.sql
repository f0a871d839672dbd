-- uses: delivery_stems, delivered_times
WITH lists AS (
    SELECT d.delivery_id, file_name IS NOT NULL AS list_present, content
    FROM delivery_stems d
    LEFT JOIN stored_files f ON f.delivery_id = d.delivery_id AND file_name = stem || '_missing_timestamps.txt'
), lines AS (
    SELECT delivery_id, try_strptime(line, '%Y-%m-%dT%H:%M:%SZ') AS parsed,
           CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = line THEN parsed END AS ts
    FROM (SELECT delivery_id, unnest(string_split(content, chr(10))) AS line FROM lists)
    WHERE line <> ''
), listed_times AS (
    SELECT DISTINCT delivery_id, ts FROM lines WHERE ts IS NOT NULL
), flagged_times AS (
    SELECT DISTINCT delivery_id, ts FROM delivered_times WHERE missing_bar AND ts IS NOT NULL
), findings AS (
    SELECT delivery_id, 'bad' AS finding FROM lines WHERE ts IS NULL
    UNION ALL SELECT delivery_id, 'listed' FROM listed_times
    UNION ALL SELECT delivery_id, 'weekend' FROM listed_times WHERE isodow(ts) > 5
    UNION ALL SELECT delivery_id, 'not_listed' FROM (FROM flagged_times EXCEPT FROM listed_times)
    UNION ALL SELECT delivery_id, 'not_flagged' FROM (FROM listed_times EXCEPT FROM flagged_times) WHERE isodow(ts) <= 5
)
SELECT delivery_id, list_present, count(*) FILTER (finding = 'bad') AS bad_lines,
       count(*) FILTER (finding = 'listed') AS listed, count(*) FILTER (finding = 'weekend') AS listed_weekend,
       count(*) FILTER (finding = 'not_listed') AS flagged_not_listed,
       count(*) FILTER (finding = 'not_flagged') AS listed_not_flagged,
       bad_lines + flagged_not_listed + listed_not_flagged = 0 AS ok
FROM lists LEFT JOIN findings USING (delivery_id)
GROUP BY delivery_id, list_present
