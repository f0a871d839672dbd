-- uses: priced_bars
WITH jumps AS (
    SELECT pair, date_sub('minute', lag(ts) OVER by_time, ts) - 1 AS gap,
           10000 * abs(open - lag(close) OVER by_time) / lag(close) OVER by_time AS jump
    FROM priced_bars
    WINDOW by_time AS (PARTITION BY pair ORDER BY ts)
)
SELECT pair,
       CASE WHEN gap <= 1 THEN gap::VARCHAR WHEN gap <= 5 THEN '2-5' WHEN gap <= 60 THEN '6-60'
            WHEN gap <= 1440 THEN '61-1440' ELSE '1441+' END AS gap_class,
       count(*) AS n_gaps, avg(jump) AS mean_bps, median(jump) AS median_bps, max(jump) AS max_bps
FROM jumps
WHERE gap IS NOT NULL
GROUP BY ALL
