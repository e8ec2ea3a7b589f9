WITH totals AS (
    SELECT link, event_date, (sum(sum(points)) OVER (PARTITION BY link ORDER BY event_date))::BIGINT AS total
    FROM activity WHERE event_date IS NOT NULL GROUP BY link, event_date
), reached AS (
    SELECT link, milestone, min(event_date) AS reached_on, arg_min(total, event_date) AS total_points
    FROM (SELECT *, unnest([1, 100, 1000, 5000]) AS milestone FROM totals)
    WHERE total >= milestone
    GROUP BY ALL
)
SELECT reached.*, (reached_on - signup_date)::INT AS days_from_signup
FROM reached LEFT JOIN (SELECT DISTINCT link, signup_date FROM members) USING (link)
