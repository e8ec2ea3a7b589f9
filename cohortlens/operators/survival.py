"""Survival analysis of members' time to first solve, with right-censoring for those who have none yet."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    greatest,
    lit,
    product,
)

from cohortlens.operators.accounts import attribute_totals_to_members
from cohortlens.settings import BY_COUNTRY, LAST_COMPLETE_YEAR, PROBLEM

CENSORING_DATE = date(LAST_COMPLETE_YEAR, 12, 31)


def days_to_first_solve(
    members: DataFrame,
    activity: DataFrame,
    groups: Sequence[str],
    cut_off: date = CENSORING_DATE,
    event_type: str = PROBLEM,
    by: Sequence[str] = BY_COUNTRY,
) -> DataFrame:
    """Return the duration (``days``) and event indicator (``solved``) for each member who signed up by ``cut_off``.

    Days run from sign-up to the link's first ``event_type`` solve, are censored at the cut-off, and are never negative.
    An account in two communities is tracked separately in each, using the solves attributed to that community.
    """
    solves = activity.filter(
        (col("event_type") == event_type) & (col("event_date") <= cut_off)
    )
    account_keys = ["link", *by]
    earliest_dates = solves.groupBy(*account_keys).agg(
        F.min("event_date").alias("event_date")
    )
    first_solves = (
        attribute_totals_to_members(earliest_dates, members, by)
        .groupBy(*account_keys)
        .agg(F.min("event_date").alias("first_solve"))
    )
    cohort = (
        members.filter(col("link").isNotNull() & (col("signup_date") <= cut_off))
        .groupBy(*dict.fromkeys([*account_keys, *groups]))
        .agg(F.min("signup_date").alias("signup_date"))
    )
    days = greatest(
        datediff(coalesce("first_solve", lit(cut_off)), "signup_date"), lit(0)
    )
    has_solved = col("first_solve").isNotNull()
    return cohort.join(first_solves, account_keys, "left").select(
        "link", *groups, days.alias("days"), has_solved.alias("solved")
    )


def kaplan_meier(durations: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute at-risk, solved and censored counts and the survival probability per group and observed ``days`` value.

    ``share_waiting`` is the product-limit estimate (Kaplan and Meier, "Nonparametric Estimation from Incomplete
    Observations", 1958). Members are aggregated per day first, so window size depends on the date range, not group size.
    """
    daily_counts = durations.groupBy(*groups, "days").agg(
        count_if("solved").alias("solved"), count_if(~col("solved")).alias("censored")
    )
    group_window = Window.partitionBy(*groups)
    at_risk = F.sum(col("solved") + col("censored")).over(
        group_window.orderBy(desc("days"))
    )
    survival_probability = product(1 - col("solved") / col("at_risk")).over(
        group_window.orderBy("days")
    )
    return daily_counts.withColumn("at_risk", at_risk).select(
        *groups,
        "days",
        "at_risk",
        "solved",
        "censored",
        survival_probability.alias("share_waiting")
    )


def time_to_first_problem(
    members: DataFrame,
    activity: DataFrame,
    cut_off: date = CENSORING_DATE,
    by: Sequence[str] = BY_COUNTRY,
    segment: str = "gender",
) -> DataFrame:
    """Compute the ``kaplan_meier`` curve from sign-up to first solved problem for each community and gender."""
    groups = [*by, segment]
    return kaplan_meier(
        days_to_first_solve(members, activity, groups, cut_off, by=by), groups
    )
