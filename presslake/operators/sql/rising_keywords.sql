-- Per week the ten keywords whose count grew most over the week before.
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
wk AS (SELECT CAST(date_trunc('week', TRY_CAST(ingestion_timestamp AS TIMESTAMP)) AS DATE) AS week, token AS word, count(*) AS n
  FROM kw WHERE source IS NOT NULL AND TRY_CAST(ingestion_timestamp AS TIMESTAMP) IS NOT NULL GROUP BY ALL),
g AS (SELECT a.week, a.word, a.n, coalesce(b.n, 0) AS prev_n, a.n - coalesce(b.n, 0) AS growth
  FROM wk a LEFT JOIN wk b ON b.word = a.word AND b.week = a.week - INTERVAL 7 DAY)
SELECT week, word, n, prev_n, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY growth DESC, word) AS r FROM g WHERE growth > 0) x
WHERE r <= 10
