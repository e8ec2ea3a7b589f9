WITH solves AS (
    SELECT *, count(*) OVER (PARTITION BY label, points) AS times_paid
    FROM {{first_seen_solves}}
    WHERE label <> ''
)
SELECT
    label, event_type, count(*) AS solves, count(DISTINCT link) AS solvers,
    count(DISTINCT country_id) AS countries, min(event_date) AS first_solved,
    first(link ORDER BY event_date, link) AS first_link,
    first(points ORDER BY times_paid DESC, points DESC) AS usual_points
FROM solves
GROUP BY ALL
