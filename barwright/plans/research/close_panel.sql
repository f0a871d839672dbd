-- uses: clean_bars
WITH chosen AS (
    SELECT pair, row_number() OVER (ORDER BY count(*) FILTER (NOT missing_bar) DESC, pair) AS place
    FROM clean_bars
    GROUP BY pair
    QUALIFY place <= 6
)
SELECT "timestamp", (SELECT string_agg(pair, ',' ORDER BY place) FROM chosen) AS pairs,
       max(close) FILTER (place = 1) AS close_1, max(close) FILTER (place = 2) AS close_2,
       max(close) FILTER (place = 3) AS close_3, max(close) FILTER (place = 4) AS close_4,
       max(close) FILTER (place = 5) AS close_5, max(close) FILTER (place = 6) AS close_6,
       (count(*) FILTER (NOT missing_bar))::INTEGER AS n_real
FROM clean_bars JOIN chosen USING (pair)
GROUP BY "timestamp"
