WITH signups AS {{signups_by_gender}},
solves AS {{activity_by_gender}},
years AS (
    SELECT country_id, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM (SELECT country_id, year FROM signups UNION SELECT country_id, year FROM solves)
    GROUP BY country_id
), flows AS (
    SELECT
        country_id, year, gender,
        coalesce(signups_per_year, 0) AS signups_per_year,
        coalesce(points_gained_per_year, 0) AS points_gained_per_year,
        coalesce(exercises_completed_per_year, 0) AS exercises_completed_per_year,
        coalesce(problems_solved_per_year, 0) AS problems_solved_per_year
    FROM years
    JOIN (SELECT DISTINCT country_id, gender FROM signups) USING (country_id)
    LEFT JOIN signups USING (country_id, year, gender)
    LEFT JOIN solves USING (country_id, year, gender)
)
SELECT
    *,
    (sum(signups_per_year) OVER so_far)::BIGINT AS cumulative_accounts_eoy,
    (sum(points_gained_per_year) OVER so_far)::BIGINT AS cumulative_points_eoy,
    (sum(exercises_completed_per_year) OVER so_far)::BIGINT AS cumulative_exercises_eoy,
    (sum(problems_solved_per_year) OVER so_far)::BIGINT AS cumulative_problems_eoy
FROM flows
WINDOW so_far AS (PARTITION BY country_id, gender ORDER BY year)
