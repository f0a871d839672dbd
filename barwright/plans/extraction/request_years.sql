-- uses: utc_requests
WITH years AS (
    SELECT *, unnest(generate_series(year(start_ts), year(end_ts)))::INTEGER AS segment_year
    FROM utc_requests
    WHERE interval_minutes >= 1 AND start_ts <= end_ts
)
SELECT request_id, segment_year,
       greatest(start_ts, make_timestamp(segment_year, 1, 1, 0, 0, 0)) AS segment_start,
       least(end_ts, make_timestamp(segment_year, 12, 31, 23, 59, 0)) AS segment_end,
       segment_start::DATE || '_' || segment_end::DATE AS label,
       pair || '_' || interval_minutes || 'm_raw_' || label || '.csv' AS file_name
FROM years
WHERE segment_start <= segment_end
