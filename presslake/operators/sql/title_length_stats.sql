-- Headline length statistics per source label.
WITH s AS (
  SELECT line_id,
         CASE WHEN ok THEN json_extract_string(line, '$.article_url') END AS article_url,
         CASE WHEN ok THEN json_extract_string(line, '$.title') END AS title,
         CASE WHEN ok THEN json_extract_string(line, '$.teaser') END AS teaser,
         CASE WHEN ok THEN json_extract_string(line, '$.source') END AS source,
         CASE WHEN ok THEN json_extract_string(line, '$.ingestion_timestamp') END AS ingestion_timestamp
  FROM (
    SELECT line_id, line,
           coalesce(json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS ok
    FROM article_lines
    WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
  ) l
)
SELECT source, count(*) AS n, min(length(title))::INTEGER AS min_len, max(length(title))::INTEGER AS max_len,
       avg(length(title))::DOUBLE AS avg_len, quantile_disc(length(title), 0.5)::INTEGER AS median_len
FROM s WHERE title IS NOT NULL AND source IS NOT NULL GROUP BY source
