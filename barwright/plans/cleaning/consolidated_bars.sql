-- uses: first_arrivals, first_segment_rows, quoted_minute_bars
WITH offers AS (
    FROM (SELECT pair, ts, open, high, low, close, volume, 'vendor' AS source, 1 AS preference FROM first_arrivals
          UNION ALL SELECT pair, ts, open, high, low, close, volume, 'files', 2 FROM first_segment_rows
          UNION ALL SELECT pair, ts, open, high, low, close, volume, 'quotes', 3 FROM quoted_minute_bars
                    WHERE side = 'bid')
    WHERE ts = date_trunc('minute', ts) AND len([x FOR x IN [open, high, low, close] IF x > 0 AND isfinite(x)]) = 4
), judged AS (
    SELECT *, EXISTS (FROM offers b
                      WHERE b.pair = a.pair AND b.ts = a.ts AND b.source <> a.source
                        AND abs(a.close - b.close) <= 0.0002::DOUBLE * least(a.close, b.close)) AS seconded
    FROM offers a
)
SELECT * EXCLUDE (preference, seconded), (count(*) OVER (PARTITION BY pair, ts))::INT AS n_sources,
       CASE WHEN n_sources = 1 THEN 'single' WHEN seconded THEN 'confirmed' ELSE 'disputed' END AS status
FROM judged
QUALIFY row_number() OVER (PARTITION BY pair, ts ORDER BY seconded DESC, preference) = 1
