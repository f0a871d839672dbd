-- uses: quoted_minute_bars
-- Once the stream has caught up, it holds the same bars as a single pass over the archive.
SELECT * FROM quoted_minute_bars
