SELECT fetch_id, row_pos, link, name, country_id, event_date, year, points, event_type
FROM {{first_seen_solves}}
