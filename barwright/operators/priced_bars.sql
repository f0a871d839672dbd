-- uses: first_arrivals
SELECT * FROM first_arrivals
WHERE ts = date_trunc('minute', ts)
  AND COLUMNS(['open', 'high', 'low', 'close']) > 0
  AND isfinite(COLUMNS(['open', 'high', 'low', 'close']))
