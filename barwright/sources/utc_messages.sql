-- The quote feed with zone-free UTC times.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM fx_quotes
