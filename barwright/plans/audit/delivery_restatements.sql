-- uses: delivered_times
WITH links AS (
    SELECT delivery_id, pair, lag(delivery_id) OVER (PARTITION BY pair ORDER BY delivery_id) AS previous_id
    FROM deliveries
    QUALIFY previous_id IS NOT NULL
), minutes AS (
    SELECT delivery_id, ts_text, missing_bar, [open, high, low, close, volume, missing_bar::DOUBLE] AS cells
    FROM delivered_times
    WHERE ts_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_id, ts_text ORDER BY line_no) = 1
), earlier AS (
    SELECT links.delivery_id, ts_text, missing_bar, cells FROM links JOIN minutes ON minutes.delivery_id = previous_id
), fates AS (
    SELECT delivery_id, CASE
        WHEN earlier.cells IS NULL THEN 'added'
        WHEN minutes.cells IS NULL THEN 'dropped'
        WHEN earlier.missing_bar AND NOT minutes.missing_bar THEN 'now_real'
        WHEN minutes.missing_bar AND NOT earlier.missing_bar THEN 'now_filled'
        WHEN earlier.cells IS DISTINCT FROM minutes.cells THEN 'revised'
        ELSE 'unchanged' END AS fate
    FROM minutes FULL JOIN earlier USING (delivery_id, ts_text)
)
SELECT links.*, count(*) FILTER (fate = 'added') AS added, count(*) FILTER (fate = 'dropped') AS dropped,
       count(*) FILTER (fate = 'now_real') AS now_real, count(*) FILTER (fate = 'now_filled') AS now_filled,
       count(*) FILTER (fate = 'revised') AS revised, count(*) FILTER (fate = 'unchanged') AS unchanged
FROM links LEFT JOIN fates USING (delivery_id)
GROUP BY ALL
