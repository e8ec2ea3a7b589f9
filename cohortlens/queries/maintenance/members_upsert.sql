WITH stored AS (SELECT DISTINCT * FROM members), incoming AS {{clean_members}}
SELECT *, 'kept' AS action FROM stored WHERE link NOT IN (SELECT link FROM incoming)
UNION ALL
SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM stored)
UNION ALL
SELECT *, if(link IN (SELECT link FROM stored), 'updated', 'inserted') FROM (FROM incoming EXCEPT FROM stored)
