SELECT DISTINCT
    fetch_id, row_pos,
    if(contains(label, 'Problème #') OR contains(label, 'Problème#'), 'problem', 'exercise') AS event_type
FROM raw_activity
