SELECT
    country_id, year,
    sum(points)::BIGINT AS points_gained_per_year,
    count(*) FILTER (event_type = 'exercise') AS exercises_completed_per_year,
    count(*) FILTER (event_type = 'problem') AS problems_solved_per_year
FROM activity
WHERE year IS NOT NULL
GROUP BY ALL
