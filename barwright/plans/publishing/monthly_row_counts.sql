-- uses: clean_bars
SELECT pair, "timestamp"[:7] AS period, count(*) AS n_rows, count(*) FILTER (missing_bar) AS filled_bars
FROM clean_bars
GROUP BY ALL
