-- uses: utc_requests, valid_quotes
WITH bucketed AS (
    SELECT *, time_bucket(to_minutes(greatest(interval_minutes, 1)), ts, TIMESTAMP '1970-01-01') AS bucket
    FROM utc_requests JOIN valid_quotes USING (pair, side)
    WHERE interval_minutes >= 1
)
SELECT request_id, pair, bucket AS ts,
       first(price ORDER BY q.ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY q.ts, seq) AS close, sum(size) AS volume, count(*) AS n_quotes
FROM bucketed q
WHERE bucket BETWEEN start_ts AND end_ts
GROUP BY ALL
