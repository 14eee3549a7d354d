WITH rules (host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parsed AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), ruled AS (
    SELECT parsed.*, rules.host || rules.path AS rule, verdict
    FROM parsed
    LEFT JOIN rules ON ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(site = '', 'allow', 'block')) AS verdict,
       if(rule IS NULL, nullif(site, ''), NULL) AS listed_as
FROM (
    SELECT *, regexp_extract(
        '.' || host, '\.((ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)\.example\.(com|net|org))$', 1
    ) AS site
    FROM ruled
)
