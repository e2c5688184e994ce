-- URLs stored under two or more distinct source labels.
SELECT article_url, list_sort(list(DISTINCT source)) AS sources, count(*) AS rows
FROM bronze_cards
GROUP BY article_url
HAVING count(DISTINCT source) >= 2
