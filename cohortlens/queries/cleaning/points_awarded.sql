SELECT DISTINCT
    fetch_id, row_pos,
    coalesce(if(contains(points_raw, '+'), TRY_CAST(regexp_extract(points_raw, '[0-9]+') AS BIGINT), 0), 0) AS points
FROM raw_activity
