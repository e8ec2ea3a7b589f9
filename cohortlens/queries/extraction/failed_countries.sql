WITH first_pages AS (
    SELECT *, TRY_CAST(
        regexp_extract(url, '^https://example\.org/users\?country=(0|[1-9][0-9]*)&page=1&title=0$', 1) AS BIGINT
    ) AS country_id
    FROM stored_pages
)
SELECT country_id, count(*) AS attempts, last(status ORDER BY fetched_at, fetch_id) AS last_status
FROM first_pages
WHERE country_id IS NOT NULL
GROUP BY country_id
HAVING count(*) FILTER (status = 200) = 0
