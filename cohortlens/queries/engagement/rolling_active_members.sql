WITH days AS (
    SELECT country_id, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM activity GROUP BY country_id
), echoes AS (
    SELECT country_id, link, points, age, event_date + age AS event_date
    FROM (SELECT *, unnest(range(28))::INT AS age FROM activity)
)
SELECT
    country_id, event_date,
    count(DISTINCT link) FILTER (age < 1) AS active_1d,
    count(DISTINCT link) FILTER (age < 7) AS active_7d,
    count(DISTINCT link) AS active_28d,
    coalesce(sum(points), 0)::BIGINT AS points_28d
FROM days LEFT JOIN echoes USING (country_id, event_date)
GROUP BY ALL
