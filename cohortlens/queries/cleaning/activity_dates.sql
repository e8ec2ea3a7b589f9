WITH parts AS (
    SELECT DISTINCT fetch_id, row_pos, regexp_extract(
        date_raw, '^[\t-\r\x{85}\pZ]*([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})', ['day', 'month', 'yy']
    ) AS written
    FROM raw_activity
)
SELECT *, year(event_date)::INT AS year
FROM (
    SELECT
        fetch_id, row_pos,
        TRY(make_date(2000 + written.yy::INT, written.month::INT, written.day::INT)) AS event_date
    FROM parts
)
