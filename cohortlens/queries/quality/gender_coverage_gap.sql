SELECT
    country_id, year, metric, everyone.value AS overall,
    coalesce(sum(genders.value), 0)::BIGINT AS by_gender,
    overall - by_gender AS missing,
    100::DOUBLE * missing / nullif(overall, 0) AS missing_pct
FROM {{stack_metrics}} AS everyone
LEFT JOIN {{yearly_metrics_by_gender}} AS genders USING (country_id, year, metric)
WHERE metric IN ('points_gained_per_year', 'exercises_completed_per_year', 'problems_solved_per_year')
GROUP BY country_id, year, metric, everyone.value
