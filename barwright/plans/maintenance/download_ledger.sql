-- uses: utc_bars
WITH classified AS (
    SELECT download_id, CASE
        WHEN ts IS NULL THEN 'undated'
        WHEN row_number() OVER arrival = 1 THEN 'inserted'
        WHEN measures IS NOT DISTINCT FROM first_value(measures) OVER arrival THEN 'repeated'
        ELSE 'conflicting' END AS class
    FROM (SELECT *, [open, high, low, close, volume] AS measures FROM utc_bars)
    WINDOW arrival AS (PARTITION BY pair, ts ORDER BY download_id, bar_id)
)
SELECT download_id, count(*) AS n_rows,
       count(*) FILTER (class = 'undated') AS undated, count(*) FILTER (class = 'inserted') AS inserted,
       count(*) FILTER (class = 'repeated') AS repeated, count(*) FILTER (class = 'conflicting') AS conflicting
FROM classified
GROUP BY download_id
