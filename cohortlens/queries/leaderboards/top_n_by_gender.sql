SELECT
    country_id, year, gender,
    (row_number() OVER (PARTITION BY country_id, year, gender ORDER BY sum(points) DESC, name))::INT AS rank,
    name, sum(points)::BIGINT AS points_gained
FROM {{attach_gender}}
WHERE year IS NOT NULL AND name IS NOT NULL AND country_id IN (SELECT country_id FROM members)
GROUP BY country_id, year, gender, name
QUALIFY rank <= 2
