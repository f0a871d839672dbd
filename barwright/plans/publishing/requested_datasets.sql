-- uses: utc_requests, requested_bars
WITH grid AS (
    SELECT request_id, unnest(generate_series(min(ts), max(ts), to_minutes(interval_minutes))) AS ts
    FROM requested_bars JOIN utc_requests USING (request_id)
    GROUP BY request_id, interval_minutes
), filled AS (
    SELECT g.request_id, g.ts, b.close, b.ts < g.ts AS missing_bar, isodow(g.ts) <= 5 AS delivered
    FROM grid g ASOF JOIN requested_bars b ON g.request_id = b.request_id AND g.ts >= b.ts
)
SELECT request_id, pair, side, interval_minutes,
       strftime(start_ts, '%Y-%m-%dT%H:%M:%SZ') AS requested_from,
       strftime(end_ts, '%Y-%m-%dT%H:%M:%SZ') AS requested_to,
       strftime(min(ts) FILTER (delivered), '%Y-%m-%dT%H:%M:%SZ') AS from_ts,
       strftime(max(ts) FILTER (delivered), '%Y-%m-%dT%H:%M:%SZ') AS to_ts,
       count(*) FILTER (delivered) AS total_rows, count(*) FILTER (delivered AND missing_bar) AS missing_bars,
       interval_minutes || '-minute ' || side || ' bars requested from ' || requested_from || ' to ' || requested_to
       || ', weekday-only (Sat/Sun excluded); missing weekday bars forward-filled and flagged via missing_bar.' AS note,
       'timestamp,open,high,low,close,volume,missing_bar' AS column_names,
       avg(close) FILTER (delivered) AS mean_close, count(*) FILTER (missing_bar) AS gap_lines
FROM filled JOIN utc_requests USING (request_id)
GROUP BY request_id, pair, side, interval_minutes, start_ts, end_ts
HAVING bool_or(delivered)
