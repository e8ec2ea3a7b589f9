WITH sentences AS (
    SELECT DISTINCT
        fetch_id,
        regexp_extract(
            evolution_text, 's''est inscrite sur Example le[\t-\r\x{85}\pZ]*([0-9]{1,2} [\pL\pN_]+ [0-9]{4})', 1
        ) AS feminine,
        regexp_extract(
            evolution_text, 's''est inscrit sur Example le[\t-\r\x{85}\pZ]*([0-9]{1,2} [\pL\pN_]+ [0-9]{4})', 1
        ) AS masculine
    FROM raw_profiles
), deciding AS (
    SELECT
        fetch_id,
        CASE WHEN feminine <> '' THEN 'female' WHEN masculine <> '' THEN 'male' ELSE 'unknown' END AS gender,
        string_split(if(feminine <> '', feminine, masculine), ' ') AS words
    FROM sentences
)
SELECT
    fetch_id,
    CASE WHEN words[3] <> '0000' THEN TRY(make_date(words[3]::INT, month, words[1]::INT)) END AS signup_date,
    gender
FROM deciding LEFT JOIN {{french_months}} ON month_name = lower(words[2])
