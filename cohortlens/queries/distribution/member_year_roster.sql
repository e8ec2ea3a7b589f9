SELECT link, unnest(generate_series(signup_year, 2025))::INT AS year, country_id, name FROM {{dated_members}}
