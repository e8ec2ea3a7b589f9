SELECT *
FROM {{activity_dates}}
JOIN {{points_awarded}} USING (fetch_id, row_pos)
JOIN {{activity_type}} USING (fetch_id, row_pos)
