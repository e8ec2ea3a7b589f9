WITH extent AS (
    SELECT
        link, count(*) AS activity_rows, count(*) FILTER (year IS NULL) AS undated_rows,
        sum(points)::BIGINT AS points, min(event_date) AS first_date, max(event_date) AS last_date
    FROM activity GROUP BY link
)
SELECT * REPLACE (
    coalesce(activity_rows, 0) AS activity_rows,
    coalesce(undated_rows, 0) AS undated_rows,
    coalesce(points, 0) AS points
)
FROM (SELECT DISTINCT * FROM members) FULL JOIN extent USING (link)
