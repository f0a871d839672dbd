-- uses: utc_bars
SELECT pair, ts, count(*) AS copies, count(DISTINCT [open, high, low, close, volume]) AS versions,
       min(bar_id) AS kept_bar_id,
       concat_ws(',', if(count(DISTINCT [open]) > 1, 'open', NULL), if(count(DISTINCT [high]) > 1, 'high', NULL),
                 if(count(DISTINCT [low]) > 1, 'low', NULL), if(count(DISTINCT [close]) > 1, 'close', NULL),
                 if(count(DISTINCT [volume]) > 1, 'volume', NULL)) AS differing,
       min(close) AS min_close, max(close) AS max_close
FROM utc_bars
WHERE ts IS NOT NULL
GROUP BY pair, ts
HAVING versions > 1
