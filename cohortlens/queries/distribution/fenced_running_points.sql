WITH quartiles AS (
    SELECT
        *,
        quantile_cont(cumulative_points_eoy, 0.25) OVER peers AS q1,
        quantile_cont(cumulative_points_eoy, 0.5) OVER peers AS median,
        quantile_cont(cumulative_points_eoy, 0.75) OVER peers AS q3
    FROM {{member_running_points}}
    WINDOW peers AS (PARTITION BY country_id, year)
)
SELECT
    *,
    CASE
        WHEN cumulative_points_eoy > q3 + 1.5 * (q3 - q1) THEN 'high'
        WHEN cumulative_points_eoy < q1 - 1.5 * (q3 - q1) THEN 'low'
    END AS side
FROM quartiles
