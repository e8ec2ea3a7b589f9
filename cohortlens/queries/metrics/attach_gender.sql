SELECT activity.*, coalesce(gender, 'unknown') AS gender
FROM activity LEFT JOIN (SELECT DISTINCT link, gender FROM members) USING (link)
