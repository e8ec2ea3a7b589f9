WITH published AS {{yearly_metrics}},
merged_members AS {{members_upsert}},
merged_activity AS {{activity_refresh}},
restated AS (
    WITH members AS (FROM merged_members), activity AS (FROM merged_activity)
    FROM {{yearly_metrics}}
)
SELECT *, 'unchanged' AS action FROM (FROM restated INTERSECT FROM published)
UNION ALL
SELECT changed.*, if(published.year IS NULL, 'inserted', 'updated')
FROM (FROM restated EXCEPT FROM published) AS changed LEFT JOIN published USING (country_id, year)
