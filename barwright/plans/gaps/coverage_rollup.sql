-- uses: aligned_minutes
WITH placed AS (
    SELECT missing_bar, unnest([
        ['day', pair, strftime(ts, '%Y-%m-%d')], ['month', pair, strftime(ts, '%Y-%m')],
        ['year', pair, strftime(ts, '%Y')], ['pair', pair, '*'], ['all', '*', '*']]) AS place
    FROM aligned_minutes
    WHERE on_weekday
)
SELECT place[1] AS grain, place[2] AS pair, place[3] AS period, count(*) AS expected,
       count(*) FILTER (NOT missing_bar) AS real_bars, count(*) FILTER (missing_bar) AS missing_bars,
       real_bars / expected AS coverage
FROM placed
GROUP BY place
