WITH members AS (SELECT * REPLACE (0 AS country_id) FROM members),
activity AS (SELECT * REPLACE (0 AS country_id) FROM activity)
SELECT
    yearly.* EXCLUDE (country_id),
    (SELECT count(DISTINCT link) FROM activity WHERE activity.year = yearly.year) AS active_accounts,
    100::DOUBLE * (points_gained_per_year - lag(points_gained_per_year) OVER in_order)
        / nullif(lag(points_gained_per_year) OVER in_order, 0) AS points_growth_pct
FROM {{yearly_metrics}} AS yearly
WINDOW in_order AS (ORDER BY year)
