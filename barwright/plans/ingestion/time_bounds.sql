-- uses: utc_bars
SELECT pair, count(*) AS n_rows, min(ts) AS earliest, max(ts) AS latest,
       first(ts ORDER BY bar_id) AS first_ts, last(ts ORDER BY bar_id) AS last_ts,
       count(*) FILTER (ts < newest) AS late_rows
FROM (SELECT *, max(ts) OVER (PARTITION BY pair ORDER BY bar_id) AS newest FROM utc_bars)
GROUP BY pair
