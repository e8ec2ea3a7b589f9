WITH signups AS (
    SELECT country_id, date_trunc('month', signup_date)::DATE AS month_start, count(DISTINCT link) AS signups
    FROM members WHERE signup_date IS NOT NULL GROUP BY ALL
), solves AS (
    SELECT
        country_id, date_trunc('month', event_date)::DATE AS month_start,
        sum(points)::BIGINT AS points_gained,
        count(*) FILTER (event_type = 'exercise') AS exercises,
        count(*) FILTER (event_type = 'problem') AS problems,
        count(DISTINCT link) AS active_accounts
    FROM activity WHERE event_date IS NOT NULL GROUP BY ALL
), months AS (
    SELECT
        country_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT country_id, month_start FROM signups UNION SELECT country_id, month_start FROM solves)
    GROUP BY country_id
)
SELECT
    country_id, month_start,
    coalesce(signups, 0) AS signups,
    coalesce(points_gained, 0) AS points_gained,
    coalesce(exercises, 0) AS exercises,
    coalesce(problems, 0) AS problems,
    coalesce(active_accounts, 0) AS active_accounts,
    coalesce(sum(signups) OVER so_far, 0)::BIGINT AS cumulative_accounts,
    coalesce(sum(points_gained) OVER so_far, 0)::BIGINT AS cumulative_points
FROM months LEFT JOIN signups USING (country_id, month_start) LEFT JOIN solves USING (country_id, month_start)
WINDOW so_far AS (PARTITION BY country_id ORDER BY month_start)
