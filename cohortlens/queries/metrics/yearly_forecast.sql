SELECT
    country_id, metric,
    (count(*) FILTER (year <= 2025))::INT AS years_used,
    regr_slope(value, year) FILTER (year <= 2025) AS slope,
    greatest(regr_intercept(value, year - 2026) FILTER (year <= 2025), 0) AS forecast,
    max(value) FILTER (year = 2026) AS actual_so_far
FROM {{stack_metrics}}
WHERE ends_with(metric, '_per_year')
GROUP BY country_id, metric
HAVING years_used >= 3
