SELECT * FROM {{yearly_metrics}} WHERE year BETWEEN 2018 AND 2025
