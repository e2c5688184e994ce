-- Best and mean position of each article URL over its placements.
SELECT article_url, count(*) AS placements, min(card_pos) AS best_pos, avg(card_pos)::DOUBLE AS avg_pos,
       count(*) FILTER (WHERE card_pos < 3) AS top3
FROM bronze_cards
WHERE card_pos IS NOT NULL
GROUP BY article_url
