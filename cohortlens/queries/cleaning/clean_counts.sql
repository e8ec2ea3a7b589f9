SELECT DISTINCT
    fetch_id,
    coalesce(TRY_CAST(regexp_replace(score_raw, '[^0-9]', '', 'g') AS BIGINT), 0) AS score,
    coalesce(TRY_CAST(regexp_replace(exercises_raw, '[^0-9]', '', 'g') AS BIGINT), 0) AS exercises_completed,
    coalesce(TRY_CAST(regexp_replace(problems_raw, '[^0-9]', '', 'g') AS BIGINT), 0) AS problems_solved
FROM raw_profiles
