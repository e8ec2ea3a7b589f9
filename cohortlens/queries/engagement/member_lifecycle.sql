WITH accounts AS (
    SELECT country_id, link, list(DISTINCT year) AS active, min(year) AS first_year
    FROM activity WHERE year IS NOT NULL GROUP BY ALL
), years AS (
    SELECT country_id, unnest(generate_series(min(year), max(year)))::INT AS year FROM activity GROUP BY country_id
), states AS (
    SELECT *, list_contains(active, year) AS is_active, list_contains(active, year - 1) AS was_active
    FROM years JOIN accounts USING (country_id)
)
SELECT
    country_id, year,
    count(*) FILTER (is_active) AS active_accounts,
    count(*) FILTER (year = first_year) AS new_accounts,
    count(*) FILTER (is_active AND was_active) AS retained_accounts,
    count(*) FILTER (is_active AND NOT was_active AND year > first_year) AS returned_accounts,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_accounts
FROM states
GROUP BY ALL
