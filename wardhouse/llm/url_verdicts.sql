-- open: verdict, trust, distrust
WITH rules (domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
),
urls AS (
    SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS address,
           string_split_regex(address, '[?#]')[1] AS location, split_part(location, '/', 1) AS name,
           translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           location[len(name) + 1:] AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, len(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
