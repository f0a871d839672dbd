-- uses: minute_returns
WITH plausible AS (FROM minute_returns WHERE abs(log_return) <= 0.005)
SELECT a.pair AS pair_a, b.pair AS pair_b, count(*) AS n_minutes,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM plausible a
JOIN plausible b ON a.ts = b.ts AND a.pair < b.pair
WHERE left(a.pair, 3) = left(b.pair, 3) OR 'ZOLVAR' IN (a.pair, b.pair)
GROUP BY ALL
HAVING count(*) >= 30
