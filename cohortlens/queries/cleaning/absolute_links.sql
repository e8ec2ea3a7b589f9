SELECT DISTINCT fetch_id, if(starts_with(href, 'http'), href, 'https://example.org' || href) AS link
FROM raw_profiles
