-- uses: aligned_minutes
SELECT pair, min(ts) AS earliest, max(ts) AS latest, count(*) AS expected,
       count(*) FILTER (NOT missing_bar) AS actual, count(*) FILTER (missing_bar) AS filled,
       count(*) FILTER (on_weekday) AS weekday_expected,
       count(*) FILTER (on_weekday AND NOT missing_bar) AS weekday_actual,
       count(*) FILTER (on_weekday AND missing_bar) AS weekday_filled
FROM aligned_minutes
GROUP BY pair
