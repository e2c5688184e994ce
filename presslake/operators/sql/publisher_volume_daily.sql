-- Cards, distinct URLs and distinct pages per source label and capture day.
SELECT source, CAST(TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS DATE) AS day,
       count(*) AS cards, count(DISTINCT article_url) AS urls, count(DISTINCT page_seq) AS pages
FROM bronze_cards
GROUP BY ALL
