-- uses: filled_minutes
SELECT pair, concat_ws(chr(10),
    pair || ' 1-minute vendor (UTC)',
    '',
    'Coverage:',
    '- From: ' || strftime(min(ts), '%Y-%m-%d %H:%M:%S UTC'),
    '- To  : ' || strftime(max(ts), '%Y-%m-%d %H:%M:%S UTC'),
    '',
    'Counts (Weekdays Only):',
    '- Total rows in file: ' || count(*),
    '- Real bars: ' || count(*) FILTER (NOT missing_bar),
    '- Filled bars: ' || count(*) FILTER (missing_bar),
    '',
    'Notes:',
    '- Weekends excluded.',
    '- Missing weekday minutes forward-filled.') AS summary
FROM filled_minutes
GROUP BY pair
