SELECT
    country_id, year,
    signups_per_year, (sum(signups_per_year) OVER so_far)::BIGINT AS cumulative_accounts_eoy,
    points_gained_per_year, (sum(points_gained_per_year) OVER so_far)::BIGINT AS cumulative_points_eoy,
    exercises_completed_per_year, (sum(exercises_completed_per_year) OVER so_far)::BIGINT AS cumulative_exercises_eoy,
    problems_solved_per_year, (sum(problems_solved_per_year) OVER so_far)::BIGINT AS cumulative_problems_eoy
FROM {{fill_year_gaps}}
WINDOW so_far AS (PARTITION BY country_id ORDER BY year)
