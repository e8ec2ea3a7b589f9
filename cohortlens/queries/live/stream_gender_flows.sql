SELECT
    country_id, date_trunc('month', event_date)::DATE AS month_start, gender,
    sum(points)::BIGINT AS points_gained,
    count(*) FILTER (event_type = 'exercise') AS exercises,
    count(*) FILTER (event_type = 'problem') AS problems
FROM {{attach_gender}}
WHERE event_date IS NOT NULL
GROUP BY ALL
