WITH ranked AS (
    SELECT
        year, link, sum(points)::BIGINT AS points_gained,
        (row_number() OVER (PARTITION BY year ORDER BY sum(points) DESC, link))::INT AS rank
    FROM activity WHERE year IS NOT NULL GROUP BY year, link
)
SELECT year, rank, link, name, country_name, points_gained
FROM ranked LEFT JOIN (SELECT DISTINCT * FROM members) USING (link) LEFT JOIN countries USING (country_id)
WHERE rank <= 100
