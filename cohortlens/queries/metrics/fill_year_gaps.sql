SELECT
    country_id, year,
    coalesce(signups_per_year, 0) AS signups_per_year,
    coalesce(points_gained_per_year, 0) AS points_gained_per_year,
    coalesce(exercises_completed_per_year, 0) AS exercises_completed_per_year,
    coalesce(problems_solved_per_year, 0) AS problems_solved_per_year
FROM {{year_spine}}
LEFT JOIN {{signups_per_year}} USING (country_id, year)
LEFT JOIN {{activity_per_year}} USING (country_id, year)
