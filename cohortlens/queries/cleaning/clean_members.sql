SELECT
    link,
    coalesce(regexp_replace(name_raw, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), listing_name) AS name,
    country_id, score, exercises_completed, problems_solved, signup_date, gender
FROM raw_profiles
JOIN {{absolute_links}} USING (fetch_id)
JOIN {{clean_counts}} USING (fetch_id)
JOIN {{signup_and_gender}} USING (fetch_id)
WHERE href IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY link ORDER BY fetched_at DESC, fetch_id DESC) = 1
