WITH ranked AS (
    SELECT
        year, country_id,
        sum(points)::BIGINT AS points_gained,
        count(DISTINCT link) AS active_accounts,
        100::DOUBLE * sum(points) / nullif(sum(sum(points)) OVER (PARTITION BY year), 0) AS share_pct,
        (rank() OVER (PARTITION BY year ORDER BY sum(points) DESC))::INT AS rank
    FROM activity WHERE year IS NOT NULL GROUP BY year, country_id
)
SELECT
    ranked.year, ranked.country_id, country_name, ranked.points_gained, ranked.active_accounts,
    ranked.share_pct, ranked.rank, earlier.rank AS previous_rank
FROM ranked
LEFT JOIN countries USING (country_id)
LEFT JOIN ranked AS earlier ON earlier.country_id = ranked.country_id AND earlier.year = ranked.year - 1
