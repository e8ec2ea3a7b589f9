WITH timed AS (
    SELECT link, points, event_date + replace(right(date_raw, 5), 'h', ':')::TIME AS solved_at
    FROM {{first_seen_solves}}
    WHERE regexp_full_match(date_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} ([01][0-9]|2[0-3])h[0-5][0-9]')
), paused AS (
    SELECT *, solved_at - lag(solved_at) OVER (PARTITION BY link ORDER BY solved_at) AS pause FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY link ORDER BY solved_at) AS sitting
    FROM paused
)
SELECT
    link, min(solved_at) AS session_start, max(solved_at) AS session_end,
    count(*) AS solves, sum(points)::BIGINT AS points
FROM numbered
GROUP BY link, sitting
