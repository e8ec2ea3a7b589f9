WITH days AS (
    SELECT link, event_date, event_date - lag(event_date) OVER (PARTITION BY link ORDER BY event_date) - 1 AS pause
    FROM (SELECT DISTINCT link, event_date FROM activity WHERE event_date IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 0) OVER (PARTITION BY link ORDER BY event_date) AS streak FROM days
), streaks AS (
    SELECT link, count(*) AS days, min(event_date) AS first_day, max(pause) AS pause
    FROM numbered GROUP BY link, streak
)
SELECT
    link, sum(days)::BIGINT AS active_days, count(*) AS streaks, max(days)::INT AS longest_streak,
    first(first_day ORDER BY days DESC, first_day) AS longest_start,
    coalesce(max(pause), 0)::INT AS longest_pause
FROM streaks
GROUP BY link
