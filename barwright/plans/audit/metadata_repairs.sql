-- uses: delivery_validation, stored_metadata
SELECT delivery_id, if(status = 'absent', 'create', 'update') AS action, pair,
       first_timestamp AS from_ts, last_timestamp AS to_ts, v.total_rows, filled_bars AS missing_bars, source
FROM delivery_validation v JOIN stored_metadata USING (delivery_id)
WHERE v.total_rows > 0 AND NOT (pair_ok AND bounds_ok AND counts_ok)
