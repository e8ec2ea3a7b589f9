WITH trimmed AS (
    SELECT
        *,
        [trim(score, ' '), trim(exercises_completed, ' '), trim(problems_solved, ' ')] AS counters,
        nullif(trim(sign_up_date, ' '), '') AS date_text,
        CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND right(date_text, 4) <> '0000'
            THEN try_strptime(date_text, '%m/%d/%Y')::DATE
        END AS parsed_date
    FROM member_exports
), checked AS (
    SELECT *, CASE
        WHEN link IS NULL OR link = '' THEN 'link'
        WHEN len([text FOR text IN counters IF regexp_full_match(text, '[0-9]{1,18}')]) < 3 THEN 'counter'
        WHEN date_text IS NOT NULL AND parsed_date IS NULL THEN 'date'
        WHEN gender_inferred IS NULL OR gender_inferred NOT IN ('male', 'female', 'unknown') THEN 'gender'
    END AS fault
    FROM trimmed
), judged AS (
    SELECT *, coalesce(
        fault, if(line_id < max(line_id) OVER (PARTITION BY report_date, link, fault), 'repeat', NULL)
    ) AS reason
    FROM checked
)
SELECT
    line_id, report_date, link, name, country_id,
    CASE WHEN reason IS NULL THEN counters[1]::BIGINT END AS score,
    CASE WHEN reason IS NULL THEN counters[2]::BIGINT END AS exercises_completed,
    CASE WHEN reason IS NULL THEN counters[3]::BIGINT END AS problems_solved,
    CASE WHEN reason IS NULL THEN parsed_date END AS signup_date,
    CASE WHEN reason IS NULL THEN gender_inferred END AS gender,
    reason
FROM judged
