-- Cards and distinct URLs per source label and lower-cased link host (null unless absolute with an authority).
SELECT source, host, count(*) AS cards, count(DISTINCT article_url) AS urls
FROM (
  SELECT source, article_url,
         CASE WHEN regexp_matches(article_url, '^[A-Za-z][A-Za-z0-9+.\-]*://')
              THEN lower(regexp_replace(regexp_replace(
                     regexp_extract(article_url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1),
                     '^.*@', ''), ':[0-9]*$', ''))
         END AS host
  FROM bronze_cards
) t
GROUP BY source, host
