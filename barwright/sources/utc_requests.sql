-- The extraction requests with zone-free UTC times.
SELECT * REPLACE (make_timestamp(epoch_us(start_ts)) AS start_ts, make_timestamp(epoch_us(end_ts)) AS end_ts)
FROM extract_requests
