SELECT *, lag(country_rank) OVER (PARTITION BY link ORDER BY year) - country_rank AS places_gained
FROM (
    SELECT
        link, year, country_id, cumulative_points_eoy,
        rank() OVER (PARTITION BY year, country_id ORDER BY cumulative_points_eoy DESC) AS country_rank,
        rank() OVER (PARTITION BY year ORDER BY cumulative_points_eoy DESC) AS site_rank
    FROM {{member_running_points}}
)
