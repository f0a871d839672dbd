-- uses: valid_quotes
SELECT pair, last(price ORDER BY ts, seq) FILTER (side = 'bid') AS bid, max(ts) FILTER (side = 'bid') AS bid_ts,
       last(price ORDER BY ts, seq) FILTER (side = 'ask') AS ask, max(ts) FILTER (side = 'ask') AS ask_ts,
       coalesce(ask < bid, false) AS crossed
FROM valid_quotes
GROUP BY pair
