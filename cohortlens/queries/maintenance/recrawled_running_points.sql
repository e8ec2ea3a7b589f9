WITH roster AS (
    SELECT link, unnest(generate_series(year(signup_date), 2025))::INT AS year, country_id, name
    FROM {{recrawled_members}}
), gains AS (
    SELECT link, home, year, sum(points) AS points FROM {{recrawled_solves}} WHERE name IS NOT NULL GROUP BY ALL
)
SELECT roster.*, coalesce(sum(points) FILTER (gains.year <= roster.year), 0)::BIGINT AS cumulative_points_eoy
FROM roster LEFT JOIN gains ON gains.link = roster.link AND home = country_id
GROUP BY ALL
