-- uses: aligned_minutes
SELECT *, (row_number() OVER (PARTITION BY pair ORDER BY n DESC, missing_bar))::INT AS frequency_rank
FROM (SELECT pair, missing_bar, count(*) AS n FROM aligned_minutes GROUP BY ALL)
