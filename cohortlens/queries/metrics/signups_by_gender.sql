SELECT country_id, gender, signup_year AS year, count(*) AS signups_per_year FROM {{dated_members}} GROUP BY ALL
