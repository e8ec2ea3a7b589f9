WITH yearly AS {{yearly_metrics}},
saved(table_name, country_id, points) AS (
    SELECT 'members', country_id, score FROM (SELECT DISTINCT * FROM members)
    UNION ALL SELECT 'activity', country_id, points FROM activity
    UNION ALL SELECT 'yearly_metrics', country_id, points_gained_per_year FROM yearly
    UNION ALL SELECT 'yearly_metrics_by_gender', country_id, if(metric = 'points_gained_per_year', value, 0)
        FROM {{yearly_metrics_by_gender}}
    UNION ALL SELECT 'top_member', country_id, points_gained FROM {{top_member}}
    UNION ALL SELECT 'top_member_by_gender', country_id, points_gained FROM {{top_member_by_gender}}
)
SELECT table_name, country_id, count(*) AS row_count, sum(points)::BIGINT AS points_total, first_year
FROM saved LEFT JOIN (SELECT country_id, min(year) AS first_year FROM yearly GROUP BY ALL) USING (country_id)
GROUP BY ALL
