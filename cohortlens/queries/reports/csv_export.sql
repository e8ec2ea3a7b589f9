WITH records(table_name, country_id, fields) AS (
    SELECT 'yearly_metrics', country_id, [*COLUMNS(* EXCLUDE (country_id))]::TEXT[] FROM {{yearly_metrics}}
    UNION ALL
    SELECT 'yearly_metrics_by_gender', country_id, [year::TEXT, gender, metric, value::TEXT]
    FROM {{yearly_metrics_by_gender}}
    UNION ALL
    SELECT 'podium', country_id, [year::TEXT, name_1, name_2, name_3] FROM {{podium}}
    UNION ALL
    SELECT 'podium_by_gender', country_id, [year::TEXT, gender, name_1, name_2] FROM {{podium_by_gender}}
    UNION ALL
    SELECT 'members', country_id, [
        name, link, score::TEXT, exercises_completed::TEXT, problems_solved::TEXT,
        strftime(signup_date, '%m/%d/%Y'), gender
    ]
    FROM (SELECT DISTINCT * FROM members)
    UNION ALL
    SELECT 'activity', country_id, [name, link, event_date::TEXT, year::TEXT, points::TEXT, event_type]
    FROM activity
)
SELECT
    table_name, country_id,
    array_to_string([
        if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
        FOR field IN fields
    ], ',') AS record
FROM records
