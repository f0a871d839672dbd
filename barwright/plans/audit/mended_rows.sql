-- uses: delivered_times
WITH firsts AS (
    FROM delivered_times SEMI JOIN deliveries USING (delivery_id)
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_id, ts ORDER BY line_no) = 1
), grid AS (
    SELECT delivery_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts
    FROM firsts GROUP BY delivery_id
), filled AS (
    SELECT delivery_id, ts, line_no AS old_line_no, [open, high, low, close, volume] AS old_measures,
           missing_bar AS old_flag, missing_bar IS NOT FALSE OR open IS NULL AS flag,
           last_value(COLUMNS('^(open|high|low|close|volume)$') IGNORE NULLS)
               OVER (PARTITION BY delivery_id ORDER BY ts)
    FROM grid LEFT JOIN firsts USING (delivery_id, ts)
)
SELECT delivery_id, row_number() OVER (PARTITION BY delivery_id ORDER BY ts) AS line_no,
       strftime(ts, '%Y-%m-%dT%H:%M:%SZ') AS "timestamp", open, high, low, close, volume,
       flag AS missing_bar, old_line_no,
       CASE WHEN old_line_no IS NULL THEN 'added'
            WHEN old_measures IS NOT DISTINCT FROM [open, high, low, close, volume] AND old_flag = flag THEN 'kept'
            ELSE 'mended' END AS action
FROM filled
WHERE isodow(ts) <= 5
