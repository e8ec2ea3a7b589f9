SELECT
    link, sum(points)::BIGINT AS points,
    count(*) FILTER (event_type = 'exercise') AS exercises,
    count(*) FILTER (event_type = 'problem') AS problems,
    count(DISTINCT event_date) AS active_days,
    min(event_date) AS first_date, max(event_date) AS last_date,
    sum(activity.points) > 8178 AS over_cap
FROM activity
GROUP BY link
