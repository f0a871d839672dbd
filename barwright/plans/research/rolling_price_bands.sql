-- uses: clean_bars
SELECT pair, "timestamp", close,
       CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS mean_20,
       mean_20 + 2 * stddev_pop(close) OVER recent AS upper_band,
       mean_20 - 2 * stddev_pop(close) OVER recent AS lower_band,
       max(close) OVER last_day AS channel_high, min(close) OVER last_day AS channel_low
FROM clean_bars
WHERE isfinite(close) AND close > 0
WINDOW recent AS (PARTITION BY pair ORDER BY "timestamp" ROWS 19 PRECEDING),
       last_day AS (PARTITION BY pair ORDER BY "timestamp" ROWS 1439 PRECEDING)
