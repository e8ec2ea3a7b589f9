SELECT country_id, year, max(cumulative_points_eoy) AS max_points, 8178::BIGINT AS points_cap
FROM {{member_running_points}}
GROUP BY ALL
