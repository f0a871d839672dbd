-- uses: utc_requests
SELECT *, CASE WHEN coalesce(interval_minutes, 0) < 1 THEN 'bad_interval'
               WHEN coalesce(side, '') NOT IN ('bid', 'ask') THEN 'bad_side'
               WHEN start_ts IS NULL OR end_ts IS NULL THEN 'open_range'
               WHEN start_ts > end_ts THEN 'reversed_range' END AS reason
FROM utc_requests
WHERE reason IS NOT NULL
