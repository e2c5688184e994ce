-- The ten most captured URLs with their share of all Bronze rows.
SELECT row_number() OVER (ORDER BY captures DESC, article_url)::INTEGER AS rank, article_url, captures,
       captures / (SELECT count(*) FROM bronze_cards)::DOUBLE AS share
FROM (SELECT article_url, count(*) AS captures FROM bronze_cards GROUP BY article_url) c
ORDER BY captures DESC, article_url
LIMIT 10
