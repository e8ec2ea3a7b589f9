"""Predict which active accounts will solve nothing next year, using logistic regression trained on earlier years."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    dayofyear,
    exp,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    row_number,
    try_divide,
    when,
)

from cohortlens.functions.numbers import coalesce_zero
from cohortlens.operators.accounts import get_accounts_with_signup_year
from cohortlens.settings import LAST_COMPLETE_YEAR, PROBLEM
from cohortlens.sources.scratch import materialize

log = logging.getLogger(__name__)

# Number of risk bins used to compute ROC AUC. Risks in the same bin count as ties.
NUM_RISK_BINS = 100_000

# Weeks are counted back from the end of the year, and an account's active weeks are stored as a bitmask.
MID_YEAR_WEEK = 26
LAST_QUARTER_MASK = 2**13 - 1


@dataclass(frozen=True)
class BacktestMetrics:
    """Evaluation metrics for predicted risks. A metric is None if there are too few outcomes to define it."""

    accounts: int
    area_under_roc: float | None
    squared_error: float | None
    squared_error_of_constant: float | None


def predict_dropout(members: DataFrame, activity: DataFrame, year: int) -> DataFrame:
    """Predict the ``risk`` that each ``link`` active in ``year`` is inactive the next year. Later data is not used."""
    examples = materialize(
        _build_account_year_features(members, activity, year), "dropout-features"
    )
    risk = _fit_risk_model(examples.filter(col("year") < year))
    return examples.filter(col("year") == year).select("link", risk.alias("risk"))


def backtest_dropout_risk(
    members: DataFrame, activity: DataFrame, outcome_year: int = LAST_COMPLETE_YEAR
) -> DataFrame:
    """Return the risks predicted in the year before ``outcome_year``, with the actual ``dropped_out`` label."""
    retained = (
        activity.filter(col("year") == outcome_year).select("link", "year").distinct()
    )
    outcomes = predict_dropout(members, activity, outcome_year - 1).join(
        retained, "link", "left"
    )
    return materialize(
        outcomes.select("link", "risk", col("year").isNull().alias("dropped_out")),
        "risks",
    )


def evaluate_backtest(predictions: DataFrame) -> BacktestMetrics:
    """Compute ROC AUC and Brier score for the ``backtest_dropout_risk`` output, with a constant-risk baseline."""
    label = col("dropped_out").cast("double")
    risk_bins = predictions.groupBy(
        floor(col("risk") * NUM_RISK_BINS).alias("level")
    ).agg(
        F.sum(label).alias("left"),
        F.sum(1 - label).alias("stayed"),
        F.sum((col("risk") - label) ** 2).alias("error"),
    )
    retained_below = F.sum("stayed").over(Window.orderBy("level")) - col("stayed") / 2
    num_dropouts = F.sum("left")
    num_retained = F.sum("stayed")
    metrics_df = risk_bins.withColumn("stayed_below", retained_below).agg(
        coalesce_zero(num_dropouts + num_retained).cast("long"),
        try_divide(
            F.sum(col("left") * col("stayed_below")), num_dropouts * num_retained
        ),
        F.sum("error") / (num_dropouts + num_retained),
        num_dropouts * num_retained / (num_dropouts + num_retained) ** 2,
    )
    metrics = BacktestMetrics(*metrics_df.first())
    log.info("Dropout model: %s", metrics)
    return metrics


def _build_account_year_features(
    members: DataFrame, activity: DataFrame, last_year: int
) -> DataFrame:
    """Build year-end ``features`` per account and active year, labelled ``left`` if the next year has no activity."""
    # Ignore dates outside the row's year, as they could leak future information.
    day_of_year = when(F.year("event_date") == col("year"), dayofyear("event_date"))
    weeks_ago = floor((366 - day_of_year) / 7).cast("int")
    week_bit = call_function("shiftleft", lit(1).cast("long"), weeks_ago)
    yearly_activity = (
        activity.filter(col("year") <= last_year)
        .groupBy("link", "year")
        .agg(
            count("*").alias("solves"),
            count_if(col("event_type") == PROBLEM).alias("problems"),
            coalesce_zero(bit_or(week_bit)).alias("weeks"),
            coalesce(F.min(weeks_ago), lit(MID_YEAR_WEEK)).alias("last_week"),
            coalesce(F.max(weeks_ago), lit(MID_YEAR_WEEK)).alias("first_week"),
        )
    )
    account_window = Window.partitionBy("link").orderBy("year")
    year = col("year")
    signup_year = col("signup_year")
    features = [
        log1p("solves"),
        log1p("problems"),
        log1p(bit_count("weeks")),
        log1p(bit_count(col("weeks").bitwiseAND(LAST_QUARTER_MASK))),
        col("last_week"),
        log1p("last_week"),
        col("first_week"),
        F.log(row_number().over(account_window)),
        lag("year").over(account_window).eqNullSafe(year - 1),
        log1p(F.sum("solves").over(account_window) - col("solves")),
        signup_year.eqNullSafe(year),
        log1p(greatest(year - signup_year, lit(0))),
    ]
    return yearly_activity.join(
        get_accounts_with_signup_year(members), "link", "left"
    ).select(
        "link",
        "year",
        array(*(feature.cast("double") for feature in features)).alias("features"),
        (~lead("year").over(account_window).eqNullSafe(year + 1))
        .cast("double")
        .alias("left"),
    )


def _fit_risk_model(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted risk as a column expression over ``features``."""
    num_examples, num_dropouts = training_df.agg(
        count("*"), coalesce_zero(F.sum("left"))
    ).first()
    if num_dropouts in (0, num_examples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return lit((num_dropouts + 1) / (num_examples + 2))
    estimator = LogisticRegression(labelCol="left", regParam=1 / num_examples, tol=1e-4)
    model = estimator.fit(
        training_df.select(array_to_vector(col("features")).alias("features"), "left")
    )
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
