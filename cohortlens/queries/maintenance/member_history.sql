WITH lines AS (
    SELECT link, report_date, name, country_id
    FROM member_exports
    WHERE link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link, report_date ORDER BY line_id DESC) = 1
), changes AS (
    SELECT
        *,
        name IS DISTINCT FROM lag(name) OVER in_order
            OR country_id IS DISTINCT FROM lag(country_id) OVER in_order AS changed
    FROM lines
    WINDOW in_order AS (PARTITION BY link ORDER BY report_date)
), numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY link ORDER BY report_date))::INT AS version
    FROM changes
)
SELECT
    link, version, name, country_id,
    min(report_date) AS valid_from,
    lead(min(report_date)) OVER (PARTITION BY link ORDER BY version) AS valid_to,
    max(report_date) AS last_seen,
    count(*) AS reports
FROM numbered
GROUP BY link, version, name, country_id
