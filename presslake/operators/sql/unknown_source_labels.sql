-- Source labels without a publisher rule, the cards they lose and the rule they probably meant.
SELECT b.source, count(*) AS cards, count(DISTINCT b.article_url) AS urls,
       (SELECT min(p.source) FROM publishers p WHERE lower(trim(p.source)) = lower(trim(b.source))) AS close_match
FROM bronze_cards b
WHERE b.source NOT IN (SELECT source FROM publishers)
GROUP BY b.source
