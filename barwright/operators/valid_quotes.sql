-- uses: utc_messages
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(size) THEN size ELSE 0 END AS size)
FROM utc_messages
WHERE ts IS NOT NULL AND side IN ('bid', 'ask') AND isfinite(price) AND price > 0
