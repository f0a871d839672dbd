-- uses: aligned_minutes
SELECT pair, (isodow(ts) - 1)::INTEGER AS day_of_week, hour(ts)::INTEGER AS hour_of_day, count(*) AS n_minutes,
       count(*) FILTER (missing_bar) AS missing_bars, avg(missing_bar::INTEGER) AS missing_share,
       avg(volume) FILTER (NOT missing_bar AND isfinite(volume) AND volume >= 0) AS mean_volume
FROM aligned_minutes
GROUP BY ALL
