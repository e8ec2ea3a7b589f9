SELECT
    activity.country_id, coalesce(gender, 'unknown') AS gender, year,
    sum(points)::BIGINT AS points_gained_per_year,
    count(*) FILTER (event_type = 'exercise') AS exercises_completed_per_year,
    count(*) FILTER (event_type = 'problem') AS problems_solved_per_year
FROM activity LEFT JOIN {{dated_members}} USING (link)
WHERE year IS NOT NULL
GROUP BY ALL
