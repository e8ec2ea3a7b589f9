"""Select and reshape the yearly tables into data for the report's charts.

Year bounds only filter rows: cumulative values still include everything before the first year shown.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, substring_index, when

from cohortlens.functions.numbers import percentage, total
from cohortlens.operators.distribution import BOX_PLOT_STATS
from cohortlens.operators.timeline import (
    Year,
    fill_grid,
    unpivot_metrics,
    filter_year_range,
)
from cohortlens.schemas import PERIOD_METRICS, METRICS, CUMULATIVE_METRICS
from cohortlens.settings import (
    BY_COUNTRY,
    FEMALE,
    LAST_COMPLETE_YEAR,
    MALE,
    DEFAULT_SITE,
)


def metric_series(
    yearly: DataFrame,
    metrics: Sequence[str] = METRICS,
    first_year: Year | None = None,
    last_year: Year = LAST_COMPLETE_YEAR,
    by: Sequence[str] = BY_COUNTRY,
) -> DataFrame:
    """Unpivot the selected ``yearly_metrics`` columns to (year, metric, value). Unknown metrics yield no rows."""
    unpivoted = unpivot_metrics(
        filter_year_range(yearly, first_year, last_year), [*by, "year"], METRICS
    )
    return unpivoted.filter(col("metric").isin(list(metrics)))


def gender_series(
    by_gender: DataFrame,
    metrics: Sequence[str] = CUMULATIVE_METRICS,
    first_year: Year | None = None,
    last_year: Year = LAST_COMPLETE_YEAR,
) -> DataFrame:
    """Filter ``yearly_metrics_by_gender`` to the selected metrics and years, without filling gaps."""
    return filter_year_range(by_gender, first_year, last_year).filter(
        col("metric").isin(list(metrics))
    )


def year_gender_grid(
    by_gender: DataFrame,
    metrics: Sequence[str] = PERIOD_METRICS,
    first_year: Year | None = None,
    last_year: Year = LAST_COMPLETE_YEAR,
    by: Sequence[str] = BY_COUNTRY,
    segment: str = "gender",
) -> DataFrame:
    """Pivot metrics to columns for grouped bar charts, covering every year and gender present and zero-filling gaps."""
    filtered = gender_series(by_gender, metrics, first_year, last_year)
    metric_columns = {
        metric: when(col("metric") == metric, col("value")) for metric in metrics
    }
    return fill_grid(filtered.withColumns(metric_columns), by, "year", segment, metrics)


def gender_share(
    by_gender: DataFrame,
    year: Year = LAST_COMPLETE_YEAR,
    metrics: Sequence[str] = CUMULATIVE_METRICS,
    by: Sequence[str] = BY_COUNTRY,
) -> DataFrame:
    """Compute the male and female percentages of each metric in ``year`` for pie charts, omitting empty slices."""
    slices = gender_series(by_gender, metrics, year, year).filter(
        col("gender").isin(MALE, FEMALE) & (col("value") > 0)
    )
    metric_total = total("value", within=[*by, "metric"])
    share_columns = [
        metric_total.alias("total"),
        percentage(col("value"), metric_total).alias("pct"),
    ]
    return slices.select(*by, "year", "metric", "gender", "value", *share_columns)


def build_chart_data(
    yearly: DataFrame,
    by_gender: DataFrame,
    podium_points: DataFrame,
    box_plot_stats: DataFrame,
    last_year: Year = LAST_COMPLETE_YEAR,
    by: Sequence[str] = BY_COUNTRY,
    points_cap: int = DEFAULT_SITE.points_cap,
) -> DataFrame:
    """Combine the data for all 15 report charts into one (chart, year, series, value) table for any plotting tool.

    There is one chart per metric, one per cumulative metric by gender, and one each for the gender shares in
    ``last_year``, the ``podium_points`` and the distribution in ``box_plot_stats``.
    """
    metric, gender = col("metric"), col("gender")
    podium_series = unpivot_metrics(
        podium_points, [*by, "year", "gender"], ["points_1", "points_2"]
    )
    distribution = unpivot_metrics(
        box_plot_stats.withColumn("points_cap", lit(points_cap)),
        [*by, "year"],
        [*BOX_PLOT_STATS, "max_points", "points_cap"],
    )
    overall = metric_series(yearly, last_year=last_year, by=by)
    shares = gender_share(by_gender, last_year, by=by).withColumn("value", col("pct"))

    def build_chart(df: DataFrame, name: Column, series: Column) -> DataFrame:
        value = col("value").cast("double")
        return df.select(
            *by,
            name.alias("chart"),
            "year",
            series.alias("series"),
            value.alias("value")
        )

    charts = [
        build_chart(overall, metric, lit("all")),
        build_chart(
            gender_series(by_gender, last_year=last_year),
            concat(metric, lit("_by_gender")),
            gender,
        ),
        build_chart(shares, lit("gender_share"), concat_ws(":", metric, gender)),
        build_chart(
            podium_series,
            lit("podium_points"),
            concat_ws(":", gender, substring_index(metric, "_", -1)),
        ),
        build_chart(distribution, lit("points_distribution"), metric),
    ]
    return reduce(DataFrame.unionByName, charts)


def overview(
    stocks: DataFrame,
    flows: DataFrame,
    stocks_by_gender: DataFrame,
    points_by_gender: DataFrame,
    podium_by_gender: DataFrame,
    by: Sequence[str] = BY_COUNTRY,
) -> DataFrame:
    """Union four charts and the podium as (section, year, series) rows, each with a chart value or a member name."""
    metric, gender = col("metric"), col("gender")
    podium_names = unpivot_metrics(
        podium_by_gender, [*by, "year", "gender"], ["name_1", "name_2"]
    ).dropna(subset="value")

    def build_section(
        df: DataFrame, name: str, series: Column, value_column: Column | str = "value"
    ) -> DataFrame:
        return df.select(
            *by,
            lit(name).alias("section"),
            "year",
            series.alias("series"),
            value_column
        )

    rank_label = concat_ws(":", gender, substring_index(metric, "_", -1))
    sections = [
        build_section(stocks, "cumulative", metric),
        build_section(flows, "per_year", metric),
        build_section(
            stocks_by_gender, "cumulative_by_gender", concat_ws(":", metric, gender)
        ),
        build_section(
            points_by_gender,
            "points_by_gender",
            gender,
            col("points_gained_per_year").alias("value"),
        ),
        build_section(
            podium_names, "podium_by_gender", rank_label, col("value").alias("name")
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )
