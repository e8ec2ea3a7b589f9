SELECT url, fetch_id, fetched_at, coalesce(length(html), 0) AS html_chars, attempts
FROM (SELECT *, count(*) OVER (PARTITION BY url) AS attempts FROM stored_pages)
WHERE status = 200
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
