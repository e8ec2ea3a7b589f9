WITH listed AS {{recrawled_members}}, labelled AS (
    SELECT solves.*, coalesce(gender, 'unknown') AS gender
    FROM {{recrawled_solves}} AS solves LEFT JOIN listed ON listed.link = solves.link AND listed.country_id = home
)
SELECT
    country_id, year, gender,
    (row_number() OVER (PARTITION BY country_id, year, gender ORDER BY sum(points) DESC, name))::INT AS rank,
    name, sum(points)::BIGINT AS points_gained
FROM labelled
WHERE year IS NOT NULL AND name IS NOT NULL AND country_id IN (SELECT country_id FROM listed)
GROUP BY country_id, year, gender, name
QUALIFY rank <= 2
