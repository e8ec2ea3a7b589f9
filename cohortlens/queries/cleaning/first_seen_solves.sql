SELECT *, left(coalesce(label, ''), 80) AS label_key
FROM raw_activity JOIN {{typed_activity_cells}} USING (fetch_id, row_pos)
WHERE event_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY link, date_raw, label_key, points ORDER BY fetch_id, row_pos) = 1
