-- uses: delivered_times, deliverable_file_audit, stored_metadata
WITH found AS (
    SELECT delivery_id, pair, count(line_no) AS total_rows,
           count(*) FILTER (NOT missing_bar) AS real_bars, count(*) FILTER (missing_bar) AS filled_bars,
           5 * count(line_no) - count(open) - count(high) - count(low) - count(close) - count(volume) AS null_cells,
           first(ts_text ORDER BY line_no) AS first_timestamp, last(ts_text ORDER BY line_no) AS last_timestamp
    FROM deliveries LEFT JOIN delivered_times USING (delivery_id)
    GROUP BY ALL
)
SELECT found.*, files_ok,
       status = 'ok' AND meta_pair IS NOT DISTINCT FROM pair AS pair_ok,
       status = 'ok' AND [from_ts, to_ts] IS NOT DISTINCT FROM [first_timestamp, last_timestamp] AS bounds_ok,
       status = 'ok' AND [m.total_rows, missing_bars] IS NOT DISTINCT FROM [found.total_rows, filled_bars] AS counts_ok,
       files_ok AND pair_ok AND bounds_ok AND counts_ok AND null_cells = 0 AND found.total_rows > 0 AS ok
FROM found
JOIN stored_metadata m USING (delivery_id)
JOIN (SELECT delivery_id, bool_and(present) AS files_ok FROM deliverable_file_audit GROUP BY ALL) USING (delivery_id)
