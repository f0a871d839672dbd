-- uses: priced_bars
WITH legs AS (
    SELECT pair, left(pair, 3) AS base, right(pair, 3) AS quote, ts, close
    FROM priced_bars
    WHERE pair SIMILAR TO '[A-Z]{6}' AND base <> quote
), deviations AS (
    SELECT xy.pair AS first_leg, yz.pair AS second_leg, xz.pair AS cross_pair, xy.ts::DATE AS bar_date,
           10000 * abs(xy.close * yz.close - xz.close) / xz.close AS bps
    FROM legs xy
    JOIN legs yz ON yz.ts = xy.ts AND yz.base = xy.quote
    JOIN legs xz ON xz.ts = xy.ts AND xz.base = xy.base AND xz.quote = yz.quote
)
SELECT * EXCLUDE (bps), count(*) AS n_minutes, count(*) FILTER (bps > 5) AS breaches,
       avg(bps) AS mean_bps, max(bps) AS max_bps
FROM deviations
GROUP BY ALL
