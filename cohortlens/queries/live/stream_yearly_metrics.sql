SELECT * FROM {{yearly_metrics}}
