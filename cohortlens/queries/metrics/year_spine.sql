WITH joined AS (
    SELECT country_id, year(min(signup_date)) AS first_signup, year(max(signup_date)) AS last_signup
    FROM members GROUP BY ALL
), solved AS (
    SELECT country_id, min(year) AS first_solve, max(year) AS last_solve FROM activity GROUP BY ALL
)
SELECT
    country_id,
    unnest(generate_series(
        least(coalesce(first_signup, 2026), first_solve), greatest(last_signup, last_solve, 2026)
    ))::INT AS year
FROM joined LEFT JOIN solved USING (country_id)
