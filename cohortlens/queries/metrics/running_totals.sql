SELECT country_id, year, COLUMNS('^cumulative_') FROM {{yearly_metrics}}
