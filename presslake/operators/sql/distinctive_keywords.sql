-- Per publisher the ten keywords with the highest tf * ln(3 / df).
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
wide AS (
  SELECT token AS word,
         count(*) FILTER (WHERE source = 'NPR') AS npr,
         count(*) FILTER (WHERE source = 'Reuters') AS reuters,
         count(*) FILTER (WHERE source = 'The Washington Post') AS the_washington_post,
         count(*) AS total
  FROM kw
  WHERE source IN ('NPR', 'Reuters', 'The Washington Post')
  GROUP BY token
),
lng AS (SELECT word, src AS source, tf, (npr > 0)::INT + (reuters > 0)::INT + (the_washington_post > 0)::INT AS df
  FROM wide, LATERAL (VALUES ('NPR', npr), ('Reuters', reuters), ('The Washington Post', the_washington_post)) v(src, tf)),
sc AS (SELECT source, word, tf, tf * ln(3.0 / df) AS score FROM lng WHERE tf > 0)
SELECT source, rank::INTEGER AS rank, word, tf, score FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY score DESC, word) AS rank FROM sc) r
WHERE rank <= 10
