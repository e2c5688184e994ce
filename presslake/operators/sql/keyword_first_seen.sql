-- Earliest capture, its source (smallest on ties) and articles per keyword.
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
),
tok AS (
  SELECT line_id, source, ingestion_timestamp, unnest(t) AS token, unnest(generate_series(0, len(t) - 1)) AS pos
  FROM (
    SELECT *, regexp_extract_all(lower(replace(title, 'İ', 'i' || chr(775))), '[a-z0-9_]{3,}') AS t
    FROM s WHERE title IS NOT NULL
  ) x
),
kw AS (
  SELECT * FROM tok WHERE token NOT IN (SELECT word FROM stop_words)
),
k AS (SELECT token, line_id, source, TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ts FROM kw WHERE source IS NOT NULL AND TRY_CAST(ingestion_timestamp AS TIMESTAMP) IS NOT NULL)
SELECT token AS word, min(ts) AS first_seen, min(source) FILTER (WHERE ts = mts) AS first_source, count(DISTINCT line_id) AS articles
FROM (SELECT *, min(ts) OVER (PARTITION BY token) AS mts FROM k) x GROUP BY token
