-- Pages captured per scheduled fetch, its outcome and the status of its latest page.
SELECT t.target_id, t.run_id, t.source,
       coalesce(p.pages, 0) AS pages,
       CASE WHEN coalesce(p.pages, 0) = 0 THEN 'not_attempted'
            WHEN p.with_html = 0 THEN 'failed'
            ELSE 'captured' END AS outcome,
       p.last_status::INTEGER AS last_status
FROM fetch_targets t
LEFT JOIN (
  SELECT target_id, count(*) AS pages, count(html) AS with_html, arg_max(status, page_seq) AS last_status
  FROM listing_pages
  WHERE target_id IS NOT NULL
  GROUP BY target_id
) p USING (target_id)
