WITH durations AS (
    SELECT
        accounts.country_id, gender, min(event_date) IS NOT NULL AS has_solved,
        greatest(coalesce(min(event_date), DATE '2025-12-31') - signup_date, 0)::INT AS days
    FROM (SELECT DISTINCT * FROM members WHERE signup_date <= '2025-12-31') AS accounts
    LEFT JOIN (FROM activity WHERE event_type = 'problem' AND event_date <= '2025-12-31') USING (link)
    GROUP BY link, accounts.country_id, gender, signup_date
), ended AS (
    SELECT
        country_id, gender, days,
        (sum(count(*)) OVER (PARTITION BY country_id, gender ORDER BY days DESC))::BIGINT AS at_risk,
        count(*) FILTER (has_solved) AS solved,
        count(*) FILTER (NOT has_solved) AS censored
    FROM durations
    GROUP BY country_id, gender, days
)
SELECT *, product(1 - solved / at_risk) OVER (PARTITION BY country_id, gender ORDER BY days) AS share_waiting
FROM ended
