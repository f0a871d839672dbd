-- uses: delivered_times
WITH context AS (
    SELECT *, lag(ts IGNORE NULLS) OVER (PARTITION BY delivery_id ORDER BY line_no) AS above,
           min(line_no) OVER (PARTITION BY delivery_id, ts) AS first_line,
           max(ts) OVER (PARTITION BY delivery_id) AS last_ts,
           CASE WHEN isodow(ts + INTERVAL 1 MINUTE) <= 5 THEN ts + INTERVAL 1 MINUTE
                ELSE date_trunc('week', ts) + INTERVAL 7 DAY + to_seconds(second(ts)) END AS successor
    FROM delivered_times
), checked AS (
    SELECT c.delivery_id, line_no, unnest([
        if(c.ts IS NULL, 'bad_timestamp', NULL),
        if(missing_bar IS NULL, 'null_flag', NULL),
        if(list_count([open, high, low, close, volume]) < 5, 'null_measure', NULL),
        if(isodow(c.ts) > 5, 'weekend', NULL),
        if(c.ts IS NOT NULL AND line_no > first_line, 'repeated', NULL),
        if(c.ts < above, 'out_of_order', NULL),
        if(c.ts < last_ts AND n.ts IS NULL, 'hole_after', NULL)]) AS defect
    FROM context c
    LEFT JOIN (SELECT DISTINCT delivery_id, ts FROM context) n ON n.delivery_id = c.delivery_id AND n.ts = successor
)
SELECT * FROM checked WHERE defect IS NOT NULL
