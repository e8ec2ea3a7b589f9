"""Task-level queries: popularity, affinity, difficulty and recommendations."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from cohortlens.models import difficulty, recommendations
from cohortlens.operators import tasks
from cohortlens.sources.scratch import make_scratch_path
from cohortlens.sources.stored_table import publish_metrics
from cohortlens.sources.tables import read_table


def task_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's solver count, country count, first solver and typical points awarded."""
    return tasks.compute_task_popularity(read_table(spark, data_dir, "raw_activity"))


def problem_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of problems that tend to be solved by the same accounts."""
    return tasks.problem_pairs(read_table(spark, data_dir, "raw_activity"))


def task_path_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tasks by PageRank over the graph of members' task-to-task transitions."""
    return tasks.compute_task_page_rank(read_table(spark, data_dir, "raw_activity"))


def problem_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each problem's difficulty, adjusted for solver ability."""
    return difficulty.estimate_problem_difficulty(
        read_table(spark, data_dir, "raw_activity")
    )


def task_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten tasks per account, holding out its latest task. Writes the hit metrics as a single-row table."""
    recommendations_df, hit_metrics = recommendations.back_test(
        read_table(spark, data_dir, "raw_activity")
    )
    publish_metrics(
        spark,
        asdict(hit_metrics) | hit_metrics.rates(),
        output_dir or make_scratch_path(spark, "recommendation-quality"),
    )
    return recommendations_df
