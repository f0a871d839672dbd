-- uses: delivered_times, first_vendor_rows=first_arrivals
WITH published AS (
    SELECT pair, ts, open, high, low, close, volume, 'published' AS source
    FROM delivered_times JOIN deliveries USING (delivery_id)
    WHERE NOT missing_bar
    QUALIFY row_number() OVER (PARTITION BY pair, ts ORDER BY delivery_id DESC, line_no DESC) = 1
)
SELECT *
FROM (FROM published UNION ALL SELECT *, 'vendor' FROM first_vendor_rows ANTI JOIN published USING (pair, ts))
WHERE ts >= '2020-11-24' AND ts < '2025-11-25'
