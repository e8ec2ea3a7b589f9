"""Data quality checks for issues in the data or its aggregation that could make reports misleading."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    forall,
    lit,
    struct,
    when,
    year,
)

from cohortlens.functions.numbers import coalesce_zero, percentage, total
from cohortlens.operators.accounts import (
    TOTAL_COLUMNS,
    accounts,
    join_member_fields,
    aggregate_solves_by_member,
    sum_points_by_member,
    join_member_fields_to_totals,
)
from cohortlens.operators.ranking import add_row_numbers
from cohortlens.operators.timeline import unpivot_metrics
from cohortlens.schemas import (
    ACTIVITY_SCHEMA,
    ACTIVITY_METRICS,
    COUNTER_COLUMNS,
    MEMBERS_SCHEMA,
)
from cohortlens.settings import AS_OF_YEAR, BY_COUNTRY, DEFAULT_SITE


def offending_rows(
    members: DataFrame,
    activity: DataFrame,
    as_of_year: int = AS_OF_YEAR,
    points_cap: int = DEFAULT_SITE.points_cap,
) -> DataFrame:
    """Return invalid member and activity rows with their original columns, once per violated ``rule``.

    ``violations`` is 1, except for a duplicated member, which is listed once with its number of extra rows.
    """
    return _find_member_violations(
        members, activity, as_of_year, points_cap
    ).unionByName(
        _find_activity_violations(members, activity), allowMissingColumns=True
    )


def count_violations(violations_df: DataFrame) -> DataFrame:
    """Count the violations from ``offending_rows`` per country and rule."""
    return violations_df.groupBy("country_id", "rule").agg(
        F.sum("violations").alias("violations")
    )


def counter_reconciliation(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute each profile counter minus the corresponding total from the extracted history, per member."""
    gaps = {
        f"{name}_gap": col(counter) - coalesce_zero(name)
        for counter, name in zip(COUNTER_COLUMNS, TOTAL_COLUMNS)
    }
    is_consistent = forall(array(*gaps.values()), lambda gap: gap == 0)
    history_totals = aggregate_solves_by_member(members, activity)
    joined = accounts(members, "country_id", *COUNTER_COLUMNS).join(
        history_totals, ["link", "country_id"], "left"
    )
    return joined.withColumns(gaps).select(
        "link", "country_id", *gaps, is_consistent.alias("consistent")
    )


def account_digest(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Return one row per link in either table, with its member columns (if any) and activity statistics.

    Matching digests indicate that no rows, values or types were lost between two copies of the data. A link in several
    countries gets one row per country, plus one for any solves that belong to none of them.
    """
    activity_stats = activity.groupBy("link", "country_id").agg(
        count("*").alias("activity_rows"),
        count_if(col("year").isNull()).alias("undated_rows"),
        total("points").alias("points"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    country_key = {"_home": struct("country_id")}
    sum_columns = ["activity_rows", "undated_rows", "points"]
    agg_exprs = {name: total(name) for name in sum_columns} | {
        "first_date": F.min("first_date"),
        "last_date": F.max("last_date"),
    }
    per_member = join_member_fields_to_totals(
        activity_stats, members, country_key
    ).groupBy("link", "_home")
    member_stats = per_member.agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return (
        members.distinct()
        .withColumns(country_key)
        .join(member_stats, ["link", "_home"], "full")
        .drop("_home")
        .fillna(0, sum_columns)
    )


def compute_gender_coverage_gap(
    yearly: DataFrame, by_gender: DataFrame, by: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Compute how much of each activity metric in ``yearly_metrics`` is missing from ``yearly_metrics_by_gender``."""
    keys = [*by, "year", "metric"]
    overall = unpivot_metrics(
        yearly, [*by, "year"], ACTIVITY_METRICS
    ).withColumnRenamed("value", "overall")
    gender_totals = by_gender.groupBy(*keys).agg(total("value").alias("by_gender"))
    missing = col("overall") - col("by_gender")
    return (
        overall.join(gender_totals, keys, "left")
        .fillna(0, ["by_gender"])
        .withColumns(
            {"missing": missing, "missing_pct": percentage(missing, col("overall"))}
        )
    )


def find_name_collisions(
    activity: DataFrame, by: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Find leaderboard entries that merge accounts with the same name, with their rank and top contributor."""
    group_keys = [*by, "year"]
    top_account = F.min(struct((-col("points_gained")).alias("deficit"), "link"))
    entries = (
        sum_points_by_member(activity, by)
        .groupBy(*group_keys, "name")
        .agg(
            count("*").alias("accounts"),
            total("points_gained").alias("points_gained"),
            top_account["link"].alias("best_link"),
            (-top_account["deficit"]).alias("best_points"),
        )
    )
    ranked = add_row_numbers(entries, group_keys, [desc("points_gained"), asc("name")])
    return ranked.filter(col("accounts") > 1).withColumn(
        "rank", col("rank").cast("int")
    )


def _find_member_violations(
    members: DataFrame, activity: DataFrame, as_of_year: int, points_cap: int
) -> DataFrame:
    row_counts = members.groupBy(*MEMBERS_SCHEMA.names).agg(count("*").alias("copies"))
    earned_points = aggregate_solves_by_member(members, activity).select(
        "link", "country_id", col("points").alias("earned")
    )
    rules = {
        "member_repeated": col("copies") > 1,
        "member_undated": col("signup_date").isNull(),
        "member_future": year("signup_date") > as_of_year,
        "member_over_cap": col("earned") > points_cap,
    }
    violation_count = when(
        col("rule") == "member_repeated", col("copies") - 1
    ).otherwise(1)
    violations_df = _explode_rule_violations(
        row_counts.join(earned_points, ["link", "country_id"], "left"), rules
    )
    return violations_df.select(
        "rule", violation_count.alias("violations"), *MEMBERS_SCHEMA.names
    )


def _find_activity_violations(members: DataFrame, activity: DataFrame) -> DataFrame:
    member_fields = {
        "member_name": col("name"),
        "signup_date": col("signup_date"),
        "is_member": lit(True),
    }
    rules = {
        "activity_undated": col("year").isNull() | col("event_date").isNull(),
        "activity_nameless": col("name").isNull() | (col("name") == ""),
        "activity_orphan": col("is_member").isNull(),
        "activity_before_signup": col("event_date") < col("signup_date"),
        "activity_other_name": col("name") != col("member_name"),
    }
    violations_df = _explode_rule_violations(
        join_member_fields(activity, members, member_fields), rules
    )
    return violations_df.select(
        "rule", lit(1).alias("violations"), *ACTIVITY_SCHEMA.names
    )


def _explode_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    violated_rules = [when(condition, rule) for rule, condition in rules.items()]
    invalid_df = df.filter(coalesce(*violated_rules).isNotNull())
    return invalid_df.withColumn("rule", explode(array(*violated_rules))).filter(
        col("rule").isNotNull()
    )
