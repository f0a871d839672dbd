-- uses: filled_minutes
SELECT pair, unnest(['bars', 'gap_summary', 'metadata', 'gap_list']) AS kind,
       regexp_replace(regexp_replace(
           replace(replace(url_encode(pair), '%20', '+'), '~', '%7E'), '^[.]', '%2E'), '^_', '%5F')
       || if(pair = '', '%5F', '_') || '1m_UTC_' || min(ts)::DATE || '_' || max(ts)::DATE
       || unnest(['.csv', '_gap_summary.txt', '_meta.json', '_missing_timestamps.txt']) AS file_name
FROM filled_minutes
GROUP BY pair
