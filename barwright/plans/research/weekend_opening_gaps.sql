-- uses: priced_bars
WITH fridays AS (
    SELECT pair, ts::DATE + 1 AS saturday, arg_max(close, ts) AS friday_close
    FROM priced_bars
    WHERE isodow(ts) = 5
    GROUP BY ALL
)
SELECT f.*, min(ts) AS reopen_ts,
       10000 * (arg_min(open, ts) - friday_close) / friday_close AS reopen_gap_bps,
       10000 * (arg_min(open, ts) FILTER (isodow(ts) = 1) - friday_close) / friday_close AS monday_gap_bps,
       count(*) FILTER (isodow(ts) = 7) AS sunday_bars
FROM fridays f
JOIN priced_bars b ON b.pair = f.pair AND ts::DATE IN (saturday + 1, saturday + 2)
GROUP BY f.pair, saturday, friday_close
