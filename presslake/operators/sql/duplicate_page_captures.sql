-- Pages captured more than once with byte-identical HTML.
SELECT url, min(page_seq) AS kept_page, count(*) AS copies,
       list_sort(list(page_seq))[2:] AS dropped
FROM listing_pages
WHERE html IS NOT NULL
GROUP BY url, html
HAVING count(*) >= 2
