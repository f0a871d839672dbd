-- uses: explained_minutes
SELECT pair, cause, count(*) AS n_minutes, min(ts) AS first_ts, max(ts) AS last_ts
FROM explained_minutes
GROUP BY ALL
