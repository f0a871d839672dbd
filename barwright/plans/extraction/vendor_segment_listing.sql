-- uses: utc_bars
WITH segments AS (
    SELECT pair, greatest(y || '-01-01', '2020-11-22') AS first_date, least(y || '-12-31', '2025-11-22') AS last_date,
           first_date || '_' || last_date AS label
    FROM (SELECT pair, unnest(generate_series(2020, 2025)) AS y FROM utc_bars GROUP BY pair)
)
SELECT s.pair, label, s.pair || '_1m_raw_' || label || '.csv' AS file_name,
       count(ts) AS n_rows, min(ts) AS earliest, max(ts) AS latest
FROM segments s
LEFT JOIN utc_bars b ON b.pair = s.pair AND ts BETWEEN first_date::TIMESTAMP AND (last_date || ' 23:59')::TIMESTAMP
GROUP BY ALL
