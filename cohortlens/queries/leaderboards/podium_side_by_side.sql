SELECT
    country_id, year,
    coalesce(max(name_1) FILTER (gender = 'male'), '—') AS male_1,
    coalesce(max(name_2) FILTER (gender = 'male'), '—') AS male_2,
    coalesce(max(name_1) FILTER (gender = 'female'), '—') AS female_1,
    coalesce(max(name_2) FILTER (gender = 'female'), '—') AS female_2
FROM {{podium_by_gender}}
GROUP BY ALL
