-- uses: priced_bars, quoted_minute_bars
SELECT pair, ts::DATE AS bar_date, count(close + bid) AS both_minutes,
       count(*) FILTER (bid IS NULL) AS bar_only, count(*) FILTER (close IS NULL) AS quote_only,
       count(*) FILTER (abs(close - bid) > 0.0002 * bid) AS mismatched,
       max(10000 * abs(close - bid) / bid) AS max_diff_bps
FROM priced_bars
FULL JOIN (SELECT pair, ts, close AS bid FROM quoted_minute_bars WHERE side = 'bid') USING (pair, ts)
GROUP BY ALL
