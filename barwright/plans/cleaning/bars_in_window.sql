-- uses: utc_bars
SELECT bar_id, pair, ts, open, high, low, close, volume
FROM utc_bars
WHERE ts >= '2020-11-22' AND ts < '2025-11-23'
