SELECT country_id, year, gender, COLUMNS('^cumulative_') FROM {{wide_metrics_by_gender}}
