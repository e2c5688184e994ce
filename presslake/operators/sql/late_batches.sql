-- Ingestion batches whose time is older than that of a batch with a smaller first page.
WITH b AS (
  SELECT ingestion_timestamp, min(page_seq) AS first_page, count(*) AS rows,
         TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ts
  FROM bronze_cards
  WHERE page_seq IS NOT NULL AND ingestion_timestamp IS NOT NULL
  GROUP BY ingestion_timestamp
), w AS (
  SELECT b1.ingestion_timestamp, b1.first_page, b1.rows, b1.ts,
         (SELECT max(b2.ts) FROM b b2 WHERE b2.first_page < b1.first_page) AS ahead
  FROM b b1
)
SELECT ingestion_timestamp, first_page, rows, (epoch_us(ahead) - epoch_us(ts)) / 1e6 AS behind_by
FROM w
WHERE ahead > ts
