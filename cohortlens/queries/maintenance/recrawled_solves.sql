-- home is the country of the member row that a solve belongs to: the link's only one, or else the solve's own.
WITH incoming AS (
    SELECT * EXCLUDE (fetch_id, row_pos) FROM {{dedup_activity}}
), solves AS (
    FROM activity ANTI JOIN incoming USING (link, country_id) UNION ALL FROM incoming
), settled AS (
    SELECT link, min(country_id) AS only_country FROM {{recrawled_members}} GROUP BY link HAVING count(*) = 1
)
SELECT solves.*, coalesce(only_country, country_id) AS home FROM solves LEFT JOIN settled USING (link)
