-- First and last capture, captures and distinct runs per article URL.
SELECT article_url, count(*) AS captures, count(DISTINCT ingestion_timestamp) AS runs,
       min(TRY_CAST(ingestion_timestamp AS TIMESTAMP)) AS first_seen,
       max(TRY_CAST(ingestion_timestamp AS TIMESTAMP)) AS last_seen,
       (epoch_us(max(TRY_CAST(ingestion_timestamp AS TIMESTAMP)))
        - epoch_us(min(TRY_CAST(ingestion_timestamp AS TIMESTAMP)))) / 3.6e9 AS hours
FROM bronze_cards
GROUP BY article_url
