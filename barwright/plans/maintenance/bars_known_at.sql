-- uses: bar_versions
SELECT pair, ts, open, high, low, close, volume
FROM bar_versions
WHERE valid_from <= '2025-11-24' AND coalesce(valid_to > '2025-11-24', true)
