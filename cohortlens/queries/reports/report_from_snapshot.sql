WITH places AS {{podium_points}},
boxes AS (
    SELECT
        country_id, year, q1, median, q3, mean, whisker_low, whisker_high,
        max_points::DOUBLE AS max_points, points_cap::DOUBLE AS points_cap
    FROM {{points_distribution}} JOIN {{yearly_best_vs_cap}} USING (country_id, year)
)
SELECT country_id, metric AS chart, year, 'all' AS series, value::DOUBLE AS value
FROM {{stack_metrics}} WHERE year <= 2025
UNION ALL SELECT country_id, metric || '_by_gender', year, gender, value FROM {{gender_series}}
UNION ALL SELECT country_id, 'gender_share', year, metric || ':' || gender, pct FROM {{gender_share}}
UNION ALL SELECT country_id, 'podium_points', year, gender || ':1', points_1 FROM places
UNION ALL SELECT country_id, 'podium_points', year, gender || ':2', points_2 FROM places
UNION ALL SELECT country_id, 'points_distribution', year, figure, value
FROM boxes UNPIVOT (value FOR figure IN (COLUMNS(* EXCLUDE (country_id, year))))
