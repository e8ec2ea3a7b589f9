WITH incoming AS (SELECT * EXCLUDE (fetch_id, row_pos) FROM {{dedup_activity}})
SELECT *, 'saved' AS source FROM activity WHERE link NOT IN (SELECT link FROM incoming)
UNION ALL
SELECT *, 'recrawl' FROM incoming
