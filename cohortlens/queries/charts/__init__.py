"""Chart data queries, up to and including the last complete year."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import metrics, series, timeline
from cohortlens.queries.metrics import yearly_metrics, yearly_metrics_by_gender
from cohortlens.settings import LAST_COMPLETE_YEAR
from cohortlens.sources.tables import read_members_and_activity

# First year shown in the published report's overall charts.
FIRST_CHART_YEAR = 2018


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly metrics for the charted years, with one column per metric."""
    return timeline.filter_year_range(yearly_metrics(spark, data_dir), FIRST_CHART_YEAR)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's four period and four cumulative metrics for the charted years, in long format."""
    return series.metric_series(
        yearly_metrics(spark, data_dir), first_year=FIRST_CHART_YEAR
    )


def gender_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's four cumulative metrics by gender."""
    return series.gender_series(yearly_metrics_by_gender(spark, data_dir))


def year_gender_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's four period metrics on a dense grid of years and genders."""
    return series.year_gender_grid(yearly_metrics_by_gender(spark, data_dir))


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the male and female shares of each country's cumulative metrics at the end of the last complete year."""
    return series.gender_share(
        metrics.metrics_by_gender_in(
            *read_members_and_activity(spark, data_dir), LAST_COMPLETE_YEAR
        )
    )
