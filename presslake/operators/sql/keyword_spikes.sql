-- Keyword hours with at least 3 uses and more than 3 times the mean hourly
-- count of the 24 hours before (silent hours count as zero); hours within the
-- first 24 hours of the data are left out.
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
hourly AS (
  SELECT token AS word, date_trunc('hour', TRY_CAST(ingestion_timestamp AS TIMESTAMP)) AS hour, count(*) AS n
  FROM kw WHERE TRY_CAST(ingestion_timestamp AS TIMESTAMP) IS NOT NULL GROUP BY ALL),
t AS (
  SELECT a.word, a.hour, a.n, coalesce(sum(b.n), 0) / 24.0 AS trailing_mean
  FROM hourly a LEFT JOIN hourly b
    ON b.word = a.word AND b.hour >= a.hour - INTERVAL 24 HOUR AND b.hour < a.hour
  GROUP BY a.word, a.hour, a.n)
SELECT word, hour, n, trailing_mean FROM t
WHERE hour >= (SELECT min(hour) FROM hourly) + INTERVAL 24 HOUR AND n >= 3 AND n > 3 * trailing_mean
