-- uses: valid_quotes
WITH books AS (
    SELECT pair, ts,
           last_value(if(side = 'bid', price, NULL) IGNORE NULLS) OVER so_far AS bid,
           last_value(if(side = 'ask', price, NULL) IGNORE NULLS) OVER so_far AS ask,
           if(side = 'bid', max(ts) FILTER (side = 'ask') OVER so_far,
              max(ts) FILTER (side = 'bid') OVER so_far) AS other_ts,
           20000 * (ask - bid) / (ask + bid) AS spread
    FROM valid_quotes
    WINDOW so_far AS (PARTITION BY pair ORDER BY ts, seq)
)
SELECT pair, date_trunc('hour', ts) AS hour_ts, count(*) AS n_spreads, count(*) FILTER (ask < bid) AS crossed,
       median(spread) AS median_bps, min(spread) AS min_bps, max(spread) AS max_bps
FROM books
WHERE other_ts >= ts - INTERVAL 60 SECOND
GROUP BY ALL
