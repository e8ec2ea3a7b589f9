WITH solved AS (
    SELECT *, count(*) OVER (PARTITION BY problem) AS solvers
    FROM (SELECT DISTINCT link, regexp_extract(label, 'Problème ?#([0-9]+)', 1) AS problem FROM raw_activity)
    WHERE problem <> ''
)
SELECT
    a.problem AS problem_a, b.problem AS problem_b, count(*) AS both_solvers,
    a.solvers AS solvers_a, b.solvers AS solvers_b,
    count(*) * (SELECT count(DISTINCT link) FROM solved) / (a.solvers * b.solvers) AS lift
FROM solved AS a JOIN solved AS b ON a.link = b.link AND a.problem < b.problem
GROUP BY a.problem, b.problem, a.solvers, b.solvers
