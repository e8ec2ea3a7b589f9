SELECT * FROM {{top_n}}
