-- Bronze rows stored more than once (nulls equal nulls), with their number of copies.
SELECT article_url, raw_html, source, ingestion_timestamp, page_seq, card_pos, count(*) AS copies
FROM bronze_cards
GROUP BY ALL
HAVING count(*) >= 2
