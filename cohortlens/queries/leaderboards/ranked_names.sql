SELECT
    country_id, year,
    (row_number() OVER (PARTITION BY country_id, year ORDER BY points_gained DESC, name))::INT AS rank,
    name, points_gained
FROM {{points_by_name}}
