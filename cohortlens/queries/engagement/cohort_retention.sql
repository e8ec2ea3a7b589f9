WITH roster AS (
    SELECT link, country_id, signup_year AS cohort_year, unnest(generate_series(signup_year, 2025))::INT AS year
    FROM {{dated_members}}
)
SELECT
    roster.country_id, cohort_year, year,
    count(DISTINCT roster.link) AS cohort_size,
    count(DISTINCT activity.link) AS active_accounts,
    coalesce(sum(points), 0)::BIGINT AS points_gained,
    active_accounts / cohort_size AS retention
FROM roster LEFT JOIN activity USING (link, year)
GROUP BY roster.country_id, cohort_year, year
