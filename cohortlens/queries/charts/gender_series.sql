SELECT * FROM {{yearly_metrics_by_gender}} WHERE year <= 2025 AND starts_with(metric, 'cumulative_')
