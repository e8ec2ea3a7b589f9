SELECT
    date_trunc('hour', fetched_at) AS hour_start,
    CASE WHEN contains(url, '/users?') THEN 'listing' WHEN contains(url, '/users/') THEN 'profile' ELSE 'other' END
        AS kind,
    count(*) AS fetches,
    count(*) FILTER (status = 200) AS succeeded,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status IS NULL) AS timeouts,
    count(*) FILTER (status NOT IN (200, 429)) AS failed
FROM stored_pages
GROUP BY ALL
