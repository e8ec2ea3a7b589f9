SELECT country_id, year, gender, COLUMNS('_per_year$') FROM {{wide_metrics_by_gender}} WHERE year <= 2025
