-- uses: utc_messages
WITH windowed AS (
    SELECT pair, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5, 10])) AS window_start,
           coalesce(side IN ('bid', 'ask'), false) AS good_side,
           coalesce(isfinite(price) AND price > 0, false) AS good_price
    FROM utc_messages
    WHERE ts IS NOT NULL
)
SELECT pair, window_start, count(*) AS n_messages, count(*) FILTER (NOT good_side) AS bad_side,
       count(*) FILTER (good_side AND NOT good_price) AS bad_price, 20 * (bad_side + bad_price) > n_messages AS alert
FROM windowed
GROUP BY pair, window_start
