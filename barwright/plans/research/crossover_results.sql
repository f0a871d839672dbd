-- uses: filled_minutes
WITH trials AS (
    SELECT pair, ts, close, missing_bar, unnest([5, 10, 30]) AS fast, unnest([20, 60, 240]) AS slow
    FROM filled_minutes
    WHERE isfinite(close) AND close > 0
), ratios AS (
    SELECT *, ln(close / lag(close) OVER by_time) AS log_return,
           CASE WHEN NOT missing_bar AND row_number() OVER by_time >= slow
                THEN avg(close) OVER (by_time ROWS fast - 1 PRECEDING)
                     / avg(close) OVER (by_time ROWS slow - 1 PRECEDING) END AS ratio
    FROM trials
    WINDOW by_time AS (PARTITION BY pair, fast ORDER BY ts)
), positions AS (
    SELECT *, coalesce(last_value(CASE WHEN ratio > 1.000000001 THEN 1 WHEN ratio < 0.999999999 THEN -1 END
                                  IGNORE NULLS) OVER (PARTITION BY pair, fast ORDER BY ts), 0) AS side
    FROM ratios
)
SELECT pair, fast, slow, count(*) AS n_bars, count(*) FILTER (side <> held) AS n_trades,
       count(*) FILTER (side = 1) AS long_bars, count(*) FILTER (side = -1) AS short_bars,
       exp(coalesce(sum(held * log_return), 0)) AS growth
FROM (SELECT *, lag(side, 1, 0) OVER (PARTITION BY pair, fast ORDER BY ts) AS held FROM positions)
GROUP BY ALL
