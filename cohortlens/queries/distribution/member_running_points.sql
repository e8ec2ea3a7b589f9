SELECT
    roster.link, roster.year, roster.country_id, roster.name,
    coalesce(sum(points_gained), 0)::BIGINT AS cumulative_points_eoy
FROM {{member_year_roster}} AS roster
LEFT JOIN {{points_by_member}} AS gains ON gains.link = roster.link AND gains.year <= roster.year
GROUP BY ALL
