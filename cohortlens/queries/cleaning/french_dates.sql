WITH split AS (
    SELECT DISTINCT fetch_id, regexp_extract_all(visit_raw, '[^\t-\r\x{85}\pZ]+') AS words FROM raw_profiles
), with_day AS (
    SELECT fetch_id, CASE len(words) WHEN 3 THEN words WHEN 2 THEN list_concat(['1'], words) END AS words
    FROM split
)
SELECT
    fetch_id,
    CASE
        WHEN regexp_full_match(words[1] || words[3], '[0-9]+') AND TRY_CAST(words[3] AS INT) BETWEEN 1 AND 9999
        THEN TRY(make_date(words[3]::INT, month, words[1]::INT))
    END AS visit_date
FROM with_day LEFT JOIN {{french_months}} ON month_name = lower(words[2])
