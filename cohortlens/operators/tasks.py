"""Task popularity, co-occurrence and centrality, derived from the task labels in raw activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from cohortlens.functions.cells import activity_type, problem_number
from cohortlens.functions.numbers import coalesce_zero
from cohortlens.operators.cleaning import dedup_activity
from cohortlens.operators.cooccurrence import (
    TASKS_PER_BLOCK,
    count_cooccurrences,
    build_interaction_matrix,
)
from cohortlens.operators.graph import page_rank
from cohortlens.sources.scratch import materialize


def labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-empty task label."""
    return df.filter(col("label") != "")


def solved_problems(raw_activity: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``link`` and solved problem number (``task``)."""
    solved = raw_activity.select("link", problem_number(col("label")).alias("task"))
    return solved.filter(col("task").isNotNull()).distinct()


def compute_task_popularity(raw_activity: DataFrame) -> DataFrame:
    """Compute each task's solve, solver and country counts, first solver and most frequent points value."""
    solves = labelled(
        dedup_activity(
            raw_activity, ["label", "link", "country_id", "event_date", "points"]
        )
    )
    first_solve = F.min(struct("event_date", "link"))
    solver_stats = (
        solves.groupBy("label", "link")
        .agg(count("*").alias("solves"), F.min("event_date").alias("event_date"))
        .groupBy("label")
        .agg(
            F.sum("solves").alias("solves"),
            count("*").alias("solvers"),
            first_solve["event_date"].alias("first_solved"),
            first_solve["link"].alias("first_link"),
        )
    )
    country_and_points_stats = (
        solves.groupingSets(
            [["label", "country_id"], ["label", "points"]],
            "label",
            "country_id",
            "points",
        )
        .agg(count("*").alias("solves"))
        .groupBy("label")
        .agg(
            count("country_id").alias("countries"),
            F.max(when(col("points").isNotNull(), struct("solves", "points")))[
                "points"
            ].alias("usual_points"),
        )
    )
    stat_columns = [
        "solves",
        "solvers",
        "countries",
        "first_solved",
        "first_link",
        "usual_points",
    ]
    event_type = activity_type(col("label")).alias("event_type")
    return solver_stats.join(country_and_points_stats, "label").select(
        "label", event_type, *stat_columns
    )


def problem_pairs(
    raw_activity: DataFrame, tasks_per_block: int = TASKS_PER_BLOCK
) -> DataFrame:
    """Compute ``lift`` (observed over expected co-occurrence) for each pair of problems with a common solver."""
    matrix = build_interaction_matrix(
        materialize(solved_problems(raw_activity), "solved-problems"), tasks_per_block
    )
    num_solvers = matrix.baskets.select("link").distinct().count()
    pairs = count_cooccurrences(matrix)
    for side in ("a", "b"):
        task_lookup = matrix.catalogue.select(
            "block", "slot", struct("task", "solvers")
        )
        pairs = pairs.join(
            task_lookup.toDF(f"block_{side}", f"slot_{side}", side),
            [f"block_{side}", f"slot_{side}"],
        )
    problem_a = least("a", "b")
    problem_b = greatest("a", "b")
    solver_count_product = problem_a["solvers"].cast("double") * problem_b["solvers"]
    return pairs.filter(col("a.task") != col("b.task")).select(
        problem_a["task"].alias("problem_a"),
        problem_b["task"].alias("problem_b"),
        "both_solvers",
        problem_a["solvers"].alias("solvers_a"),
        problem_b["solvers"].alias("solvers_b"),
        (col("both_solvers") * float(num_solvers) / solver_count_product).alias("lift"),
    )


def task_steps(raw_activity: DataFrame) -> DataFrame:
    """Count the accounts (``weight``) that solved each ``target`` task directly after each ``source`` task.

    ``source`` is null when there is no directly preceding task, so every task appears as a target.
    """
    # Pages list the newest solve first, so each row is the target of its own edge and the source of the edge above it.
    # Grouping the two endpoints by row position avoids a window over an arbitrarily long page.
    null_string = lit(None).cast("string")
    edge_endpoints = array(
        struct(
            "row_pos", null_string.alias("source"), col("label").alias("target"), "link"
        ),
        struct(
            (col("row_pos") - 1).alias("row_pos"),
            col("label").alias("source"),
            null_string.alias("target"),
            null_string.alias("link"),
        ),
    )
    return (
        labelled(raw_activity)
        .select("fetch_id", inline(edge_endpoints))
        .groupBy("fetch_id", "row_pos")
        .agg(
            *(
                any_value(column, True).alias(column)
                for column in ("source", "target", "link")
            )
        )
        .filter(col("target").isNotNull())
        .groupBy("source", "target")
        .agg(count_distinct("link").alias("weight"))
    )


def compute_task_page_rank(raw_activity: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each task's PageRank and weighted in-degree in the ``task_steps`` graph, ignoring self-loops."""
    edges = materialize(task_steps(raw_activity), "task-steps")
    connects_distinct_tasks = col("source") != col("target")
    nodes = edges.groupBy(col("target").alias("node")).agg(
        coalesce_zero(F.sum(when(connects_distinct_tasks, col("weight")))).alias(
            "in_weight"
        )
    )
    ranked = page_rank(nodes, edges.filter(connects_distinct_tasks), iterations).join(
        nodes, "node"
    )
    return ranked.select(col("node").alias("label"), "score", "in_weight")
