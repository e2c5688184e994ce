-- Distinct stored URLs that agree after removing query, fragment, case of scheme and host and one trailing '/'.
WITH u AS (
  SELECT DISTINCT article_url,
         regexp_replace(article_url, '[?#].*$', '') AS bare
  FROM bronze_cards
  WHERE article_url <> ''
), n AS (
  SELECT article_url,
         lower(regexp_extract(bare, '^((?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/]*)', 1))
         || regexp_replace(substr(bare, length(regexp_extract(bare, '^((?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/]*)', 1)) + 1), '/$', '')
         AS norm
  FROM u
)
SELECT norm, list_sort(list(article_url)) AS variants, count(*) AS n
FROM n
GROUP BY norm
HAVING count(*) >= 2
