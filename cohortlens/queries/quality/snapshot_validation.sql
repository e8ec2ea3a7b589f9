WITH accounts AS (
    SELECT DISTINCT * FROM members
), solves AS (
    SELECT activity.*, accounts.link AS member, accounts.name AS member_name, signup_date
    FROM activity LEFT JOIN accounts USING (link)
), offences(country_id, rule) AS (
    SELECT country_id, 'member_repeated' FROM (FROM members EXCEPT ALL FROM accounts)
    UNION ALL SELECT country_id, 'member_undated' FROM accounts WHERE signup_date IS NULL
    UNION ALL SELECT country_id, 'member_future' FROM accounts WHERE year(signup_date) > 2026
    UNION ALL SELECT country_id, 'member_over_cap' FROM accounts
        WHERE link IN (SELECT link FROM activity GROUP BY link HAVING sum(points) > 8178)
    UNION ALL SELECT country_id, 'activity_undated' FROM solves WHERE year IS NULL OR event_date IS NULL
    UNION ALL SELECT country_id, 'activity_nameless' FROM solves WHERE name IS NULL OR name = ''
    UNION ALL SELECT country_id, 'activity_orphan' FROM solves WHERE member IS NULL
    UNION ALL SELECT country_id, 'activity_before_signup' FROM solves WHERE event_date < signup_date
    UNION ALL SELECT country_id, 'activity_other_name' FROM solves WHERE name <> member_name
)
SELECT country_id, rule, count(*) AS violations FROM offences GROUP BY ALL
