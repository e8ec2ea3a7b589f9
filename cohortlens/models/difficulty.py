"""Problem difficulty estimation with the Rasch model, which adjusts for the ability of each problem's solvers.

An account solves a problem with probability 1 / (1 + exp(difficulty − ability)). Under this model,
ability depends only on how many problems the account solved, and difficulty only on how many accounts
solved the problem. Spark therefore aggregates all account × problem outcomes into two histograms, each
no larger than the number of problems, and fitting on these is exact.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cohortlens.operators.ranking import value_counts
from cohortlens.operators.tasks import solved_problems
from cohortlens.sources.scratch import materialize

TOLERANCE = 1e-6
MAX_ITERATIONS = 500

# The Hessian changes little within this step size, so every Newton step improves the fit.
MAX_STEP_SIZE = 0.5


def estimate_problem_difficulty(raw_activity: DataFrame) -> DataFrame:
    """Return each problem's ``solvers`` count and the MAP estimate of ``difficulty`` under a standard normal prior."""
    solved = materialize(solved_problems(raw_activity), "solved-problems")
    problems = solved.groupBy(col("task").alias("problem")).agg(
        count("*").alias("solvers")
    )
    accounts = solved.groupBy("link").agg(count("*").alias("solved"))
    solver_histogram = value_counts(problems, [], "solvers").toArrow()
    solved_histogram = value_counts(accounts, [], "solved").toArrow()
    difficulty = fit_difficulties(
        *(column.to_numpy() for column in (*solved_histogram, *solver_histogram))
    )
    fitted = solver_histogram.select(["solvers"]).append_column(
        "difficulty", [difficulty]
    )
    difficulty_lookup = raw_activity.sparkSession.createDataFrame(fitted)
    return problems.join(difficulty_lookup, "solvers").select(
        "problem", "solvers", "difficulty"
    )


def fit_difficulties(
    num_solved: np.ndarray,
    num_accounts: np.ndarray,
    num_solvers: np.ndarray,
    num_problems: np.ndarray,
) -> np.ndarray:
    """Jointly fit abilities and difficulties by Newton's method, and return the difficulty for each solver count.

    The inputs are two histograms: ``num_accounts[i]`` accounts solved ``num_solved[i]`` problems, and
    ``num_problems[j]`` problems have ``num_solvers[j]`` solvers.
    """
    params = np.zeros(len(num_solved) + len(num_solvers))
    for _ in range(MAX_ITERATIONS):
        ability, difficulty = np.split(params, [len(num_solved)])
        solve_prob = 1 / (1 + np.exp(difficulty[None, :] - ability[:, None]))
        variance = solve_prob * (1 - solve_prob)
        # At the optimum, each parameter equals the residual between its observed and expected counts.
        gradient = (
            np.concatenate(
                [
                    num_solved - solve_prob @ num_problems,
                    num_accounts @ solve_prob - num_solvers,
                ]
            )
            - params
        )
        hessian = np.block(
            [
                [np.diag(variance @ num_problems + 1), -variance * num_problems],
                [-variance.T * num_accounts, np.diag(num_accounts @ variance + 1)],
            ]
        )
        step = np.linalg.solve(hessian, gradient)
        step_size = np.abs(step).max(initial=0)
        if step_size < TOLERANCE:
            return difficulty
        params = params + step * min(1, MAX_STEP_SIZE / step_size)
    raise RuntimeError(f"The difficulties did not converge in {MAX_ITERATIONS} steps.")
