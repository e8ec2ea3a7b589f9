WITH shared AS (
    SELECT
        country_id, year, name, count(*) AS accounts,
        first(link ORDER BY points_gained DESC, link) AS best_link, max(points_gained) AS best_points
    FROM {{points_by_member}}
    GROUP BY ALL
    HAVING accounts > 1
)
SELECT country_id, year, name, accounts, points_gained, best_link, best_points, rank
FROM shared JOIN {{ranked_names}} USING (country_id, year, name)
