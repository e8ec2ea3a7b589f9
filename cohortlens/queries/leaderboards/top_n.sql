SELECT * FROM {{ranked_names}} WHERE rank <= 3
