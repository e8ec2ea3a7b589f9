WITH RECURSIVE named AS (
    SELECT DISTINCT link, country_id, name FROM member_exports WHERE link IS NOT NULL AND name <> ''
), reachable(link, other) AS (
    SELECT link, link FROM member_exports WHERE link IS NOT NULL
    UNION
    SELECT reachable.link, namesake.link
    FROM reachable JOIN named ON named.link = reachable.other JOIN named AS namesake USING (country_id, name)
)
SELECT link, min(other) AS group_link, count(*) AS group_size FROM reachable GROUP BY link
