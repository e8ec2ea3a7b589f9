WITH ranked AS (
    SELECT
        country_id, year, sum(points) AS points,
        count(*) OVER (PARTITION BY country_id, year) AS accounts,
        row_number() OVER (PARTITION BY country_id, year ORDER BY sum(points) DESC) AS place
    FROM activity WHERE year IS NOT NULL GROUP BY country_id, year, link
)
SELECT
    country_id, year, accounts, sum(points)::BIGINT AS points_gained,
    100::DOUBLE * sum(points) FILTER (place <= ceil(accounts / 10)) / nullif(sum(points), 0) AS top_decile_pct,
    sum(points * (accounts + 1 - 2 * place))::DOUBLE / nullif(accounts * sum(points), 0) AS gini
FROM ranked
GROUP BY country_id, year, accounts
