WITH urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
), site_rules (site, section, action) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), spam_words AS (
    SELECT unnest(['ads', 'adult', 'bets', 'casino', 'pills', 'poker', 'porn', 'spam', 'xxx']) AS word
), fitting AS (
    SELECT page_id, site || section AS pattern, action, true AS is_site_rule
    FROM urls JOIN site_rules ON ends_with('.' || host, '.' || site) AND starts_with(path, section)
    UNION ALL
    SELECT page_id, '*^' || word || '^*', 'block', false
    FROM urls JOIN spam_words ON list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
)
SELECT page_id, host, path, CASE WHEN is_site_rule THEN pattern END AS rule, coalesce(action, 'allow') AS verdict, pattern
FROM urls LEFT JOIN fitting USING (page_id)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY is_site_rule DESC, length(pattern) DESC, pattern DESC) = 1
