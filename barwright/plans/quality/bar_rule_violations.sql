-- uses: utc_bars
WITH finite AS (
    SELECT bar_id, pair, ts, [if(isfinite(x), x, NULL) FOR x IN [open, high, low, close, volume]] AS m,
           m[1] AS o, m[2] AS h, m[3] AS l, m[4] AS c, m[5] AS v
    FROM utc_bars
), checked AS (
    SELECT bar_id, unnest([
        if(ts IS NULL, 'null_ts', NULL),
        if(ts <> date_trunc('minute', ts), 'off_minute', NULL),
        if(isodow(ts + INTERVAL 2 HOUR) > 5, 'market_closed', NULL),
        if(list_count(m) < 5, 'missing_measure', NULL),
        if(least(o, h, l, c) <= 0, 'nonpositive_price', NULL),
        if(h < l, 'high_below_low', NULL),
        if(o > h OR c > h OR o < l OR c < l, 'outside_range', NULL),
        if(v < 0, 'negative_volume', NULL)]) AS rule, pair, ts
    FROM finite
)
SELECT * FROM checked WHERE rule IS NOT NULL
