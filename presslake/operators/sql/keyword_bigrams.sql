-- Adjacent keyword pairs (after stop-word removal) per source label.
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
seq AS (SELECT line_id, source, token, row_number() OVER (PARTITION BY line_id ORDER BY pos) AS i FROM kw)
SELECT a.token AS first, b.token AS second, a.source, count(*) AS n
FROM seq a JOIN seq b ON a.line_id = b.line_id AND b.i = a.i + 1
WHERE a.source IS NOT NULL GROUP BY ALL
