SELECT * FROM {{yearly_metrics}} UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (country_id, year))))
