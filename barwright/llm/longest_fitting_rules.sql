WITH urls AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages),
sites(site, prefix, decision) AS (
  VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
         ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
keywords AS (
  SELECT unnest(['casino', 'poker', 'bets', 'betting', 'adult', 'porn', 'xxx',
                 'pills', 'viagra', 'spam', 'ads']) AS word),
matched AS (
  SELECT *,
         (SELECT max_by({'rule': site || prefix, 'verdict': decision}, length(site || prefix)) FROM sites
          WHERE suffix('.' || host, '.' || site) AND starts_with(path, prefix)) AS longest,
         (SELECT '*^' || max_by(word, (length(word), word)) || '^*' FROM keywords
          WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)) AS keyword
  FROM urls)
SELECT page_id, host, path, longest.rule AS rule,
       coalesce(longest.verdict, if(keyword IS NULL, 'allow', 'block')) AS verdict,
       if(longest IS NULL, keyword, NULL) AS keyword_rule
FROM matched
