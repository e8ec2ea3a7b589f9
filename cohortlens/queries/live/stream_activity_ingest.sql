SELECT link, date_raw, label_key, points, event_date, year FROM {{first_seen_solves}}
