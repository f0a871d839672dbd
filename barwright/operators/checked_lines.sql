-- uses: named_headers
WITH split_lines AS (
    SELECT *, [CASE WHEN trim(part, ' ') NOT IN ('', 'NA', 'NaN') THEN trim(part, ' ') END
               FOR part IN string_split(line, ',')] AS fields
    FROM segment_lines LEFT JOIN named_headers USING (file_id)
    WHERE line <> ''
), texts AS (
    SELECT *, fields[list_position(names, 'timestamp')] AS ts_text,
           [fields[list_position(names, name)] FOR name IN ['open', 'high', 'low', 'close', 'volume']] AS numbers
    FROM split_lines
), laid_out AS (
    SELECT *, CASE
        WHEN ts_text SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?' THEN 'iso_space'
        WHEN ts_text SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?' THEN 'iso_t'
        WHEN ts_text SIMILAR TO '\d\d\.\d\d\.\d{4} \d\d:\d\d:\d\d(\.\d{1,3})?( Z| [+-]\d\d:\d\d)?' THEN 'dotted'
        WHEN ts_text SIMILAR TO '\d\d/\d\d/\d{4} \d\d:\d\d(:\d\d)?' THEN 'slashed' END AS layout,
        regexp_extract(ts_text, '^.{11}(\d\d):(\d\d):?(\d*)\.?(\d*) ?([+-]?)(\d*):?(\d*)',
                       ['h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS t
    FROM texts
), pieces AS (
    SELECT *,
           try_strptime(ts_text[:10], ['%Y-%m-%d', '%d.%m.%Y', '%d/%m/%Y']) AS midnight,
           try_cast(t.h AS BIGINT) AS h, try_cast(t.m AS BIGINT) AS m, try_cast('0' || t.s AS BIGINT) AS s,
           try_cast('0' || t.zone_m AS INTEGER) AS zone_m,
           try_cast('0' || t.zone_h AS SMALLINT)::BIGINT * 60 + zone_m AS zone_minutes
    FROM laid_out
), timed AS (
    SELECT *, CASE WHEN layout IS NOT NULL AND year(midnight) > 0 AND h < 24 AND m < 60 AND s < 60
                        AND zone_m < 60 AND zone_minutes <= 18 * 60
                   THEN midnight + to_minutes(h * 60 + m + if(t.sign = '-', 1, -1) * zone_minutes)
                        + to_microseconds(s * 1000000 + rpad(t.fraction, 6, '0')::BIGINT) END AS ts
    FROM pieces
)
SELECT file_id, line_no, pair, header, line, ts_text, ts,
       CASE WHEN ts_text IS NULL THEN 'empty' WHEN ts IS NULL THEN 'bad' ELSE layout END AS form,
       try_cast(numbers[1] AS DOUBLE) AS open, try_cast(numbers[2] AS DOUBLE) AS high,
       try_cast(numbers[3] AS DOUBLE) AS low, try_cast(numbers[4] AS DOUBLE) AS close,
       try_cast(numbers[5] AS DOUBLE) AS volume,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN line = header THEN 'repeated_header'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN form = 'bad' THEN 'bad_timestamp'
            WHEN list_bool_or([n NOT SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' FOR n IN numbers])
            THEN 'bad_number' END AS reason
FROM timed
