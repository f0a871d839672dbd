-- uses: utc_bars
-- Each pair twice: as known before the late downloads, and with them.
SELECT {'name': b.pair, 'is_new': is_new} AS pair, ts, open, high, low, close, volume
FROM (SELECT *, unnest([false, true]) AS is_new FROM utc_bars) b
WHERE ts IS NOT NULL AND (is_new OR fetched_at < '2025-11-24 12:00')
QUALIFY row_number() OVER (PARTITION BY b.pair, is_new, ts ORDER BY bar_id) = 1
