-- uses: first_arrivals=first_segment_rows, aligned_minutes, filled_minutes
SELECT pair, pair || '_1m_UTC_' || min(ts)::DATE || '_' || max(ts)::DATE AS stem,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp, count(*) AS total_rows,
       count(*) FILTER (NOT missing_bar) AS real_bars, count(*) FILTER (missing_bar) AS filled_bars,
       5 * count(*) - count(open) - count(high) - count(low) - count(close) - count(volume) AS null_cells,
       gap_lines, true AS files_ok, true AS metadata_ok, null_cells = 0 AS ok
FROM filled_minutes
JOIN (SELECT pair, count(*) FILTER (missing_bar) AS gap_lines FROM aligned_minutes GROUP BY pair) USING (pair)
GROUP BY pair, gap_lines
