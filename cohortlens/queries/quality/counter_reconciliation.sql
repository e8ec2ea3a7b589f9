SELECT
    link, accounts.country_id,
    (score - coalesce(sum(points), 0))::BIGINT AS points_gap,
    exercises_completed - count(*) FILTER (event_type = 'exercise') AS exercises_gap,
    problems_solved - count(*) FILTER (event_type = 'problem') AS problems_gap,
    points_gap = 0 AND exercises_gap = 0 AND problems_gap = 0 AS consistent
FROM (SELECT DISTINCT * FROM members) AS accounts LEFT JOIN activity USING (link)
GROUP BY link, accounts.country_id, score, exercises_completed, problems_solved
