SELECT country_id, link, name, year, sum(points)::BIGINT AS points_gained
FROM activity
WHERE year IS NOT NULL AND name IS NOT NULL
GROUP BY ALL
