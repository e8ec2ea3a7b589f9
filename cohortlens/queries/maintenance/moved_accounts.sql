WITH moved AS (
    SELECT link, country_id, name, signup_date, gender, count(*) OVER (PARTITION BY link) AS countries
    FROM {{recrawled_members}}
    QUALIFY countries > 1
)
SELECT
    moved.*,
    coalesce(sum(points), 0)::BIGINT AS points,
    count(*) FILTER (event_type = 'exercise') AS exercises,
    count(*) FILTER (event_type = 'problem') AS problems
FROM moved LEFT JOIN {{recrawled_solves}} USING (link, country_id)
GROUP BY ALL
