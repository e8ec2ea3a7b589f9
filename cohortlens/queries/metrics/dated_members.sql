SELECT DISTINCT link, name, country_id, gender, year(signup_date)::INT AS signup_year
FROM members
WHERE signup_date IS NOT NULL
