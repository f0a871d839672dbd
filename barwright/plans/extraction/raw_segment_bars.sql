-- uses: quoted_minute_bars
SELECT pair,
       greatest(year(ts) || '-01-01', '2020-11-22') || '_' || least(year(ts) || '-12-31', '2025-11-22') AS label,
       ts, open, high, low, close, volume
FROM quoted_minute_bars
WHERE side = 'bid' AND ts BETWEEN '2020-11-22 00:00' AND '2025-11-22 23:59'
