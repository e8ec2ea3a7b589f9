SELECT
    line_id,
    CASE WHEN len(parts) = 3 THEN
        TRY_CAST(regexp_extract(parts[3], '^[\t-\r\x{85}\pZ]*([+-]?[0-9]+)[\t-\r\x{85}\pZ]*$', 1) AS INT)
    END AS signup_year
FROM (SELECT line_id, string_split(sign_up_date, '/') AS parts FROM member_exports)
