-- A CSV file cannot tell an empty name from none.
WITH parsed AS (
    SELECT * REPLACE (nullif(name, '') AS name) FROM activity
)
FROM (WITH activity AS (FROM parsed) FROM {{report_from_snapshot}})
