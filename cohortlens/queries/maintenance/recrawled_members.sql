WITH incoming AS {{clean_members}}
SELECT DISTINCT * FROM members ANTI JOIN incoming USING (link, country_id)
UNION ALL
FROM incoming
