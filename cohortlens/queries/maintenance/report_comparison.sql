WITH reports AS (
    SELECT *, lag(report_date) OVER (PARTITION BY country_id ORDER BY report_date) AS previous_date
    FROM (SELECT DISTINCT country_id, report_date FROM member_exports)
    QUALIFY previous_date IS NOT NULL
), listed AS (
    SELECT
        country_id, report_date, link,
        max(score) AS score, max(exercises_completed) AS exercises, max(problems_solved) AS problems
    FROM {{import_member_exports}}
    WHERE link <> ''
    GROUP BY ALL
), compared AS (
    SELECT DISTINCT reports.country_id, reports.report_date, link, previous_date
    FROM reports
    JOIN listed ON listed.country_id = reports.country_id AND listed.report_date IN (reports.report_date, previous_date)
)
SELECT
    compared.*,
    CASE
        WHEN earlier.link IS NULL THEN 'joined'
        WHEN later.link IS NULL THEN 'left'
        WHEN earlier.score IS NULL OR later.score IS NULL THEN 'unreadable'
        WHEN (earlier.score, earlier.exercises, earlier.problems) = (later.score, later.exercises, later.problems)
            THEN 'unchanged'
        ELSE 'changed'
    END AS status,
    later.score - earlier.score AS score_gain,
    later.exercises - earlier.exercises AS exercises_gain,
    later.problems - earlier.problems AS problems_gain
FROM compared
LEFT JOIN listed AS earlier
    ON (earlier.country_id, earlier.report_date, earlier.link) = (compared.country_id, previous_date, compared.link)
LEFT JOIN listed AS later
    ON (later.country_id, later.report_date, later.link) = (compared.country_id, compared.report_date, compared.link)
