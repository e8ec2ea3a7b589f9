"""Validate and analyse member lines from earlier CSV reports, whose fields are still unparsed strings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exists,
    forall,
    inline,
    lag,
    lead,
    lit,
    struct,
    trim,
    when,
)

from cohortlens.functions.dates import export_date
from cohortlens.functions.text import extract_integer
from cohortlens.operators.graph import connected_components
from cohortlens.operators.joins import lookup
from cohortlens.operators.ranking import last_per_key
from cohortlens.schemas import COUNTER_COLUMNS
from cohortlens.settings import GENDERS
from cohortlens.sources.scratch import materialize

_INTEGER_PATTERN = r"\A *+([0-9]{1,18}) *+\z"


def validate_export_lines(lines: DataFrame) -> DataFrame:
    """Return every line with either a rejection ``reason`` or its parsed values in the ``typed`` struct.

    The reason is the first of ``link``, ``counter``, ``date`` and ``gender`` that fails validation, or
    ``repeat`` if a later valid line in the same report has the same link.
    """
    counters = [
        extract_integer(col(name), _INTEGER_PATTERN).alias(name)
        for name in COUNTER_COLUMNS
    ]
    date_text = trim("sign_up_date")
    typed = struct(
        *counters,
        export_date(date_text).alias("signup_date"),
        col("gender_inferred").alias("gender"),
    )
    validation_error = (
        when(_is_blank(col("link")), "link")
        .when(
            exists(
                array(*(f"typed.{name}" for name in COUNTER_COLUMNS)), Column.isNull
            ),
            "counter",
        )
        .when(~_is_blank(date_text) & col("typed.signup_date").isNull(), "date")
        .when(~col("typed.gender").isin(*GENDERS).eqNullSafe(True), "gender")
    )
    validated = lines.withColumn("typed", typed).withColumn("fault", validation_error)
    # Join back on the unique line id so that a link repeated throughout a report does not become a hot key.
    last_valid_lines = (
        validated.filter(col("fault").isNull())
        .groupBy("report_date", "link")
        .agg(F.max("line_id").alias("line_id"))
        .select("line_id", lit(True).alias("accepted"))
    )
    return validated.join(last_valid_lines, "line_id", "left").select(
        *lines.columns,
        when(col("accepted"), col("typed")).alias("typed"),
        when(col("accepted").isNull(), coalesce("fault", lit("repeat"))).alias(
            "reason"
        ),
    )


def member_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's name and country, with validity ranges from the report dates.

    A version stays valid until a report shows different values; being absent from a report does not close it.
    """
    with_link = lines.filter(col("link").isNotNull()).select(
        "link", "report_date", "line_id", "name", "country_id"
    )
    report_window = Window.partitionBy("link").orderBy("report_date")
    tracked_fields = struct("name", "country_id")
    versions = (
        last_per_key(with_link, ["link", "report_date"], ["line_id"])
        .withColumn(
            "changed",
            ~tracked_fields.eqNullSafe(lag(tracked_fields).over(report_window)),
        )
        .withColumn("version", count_if("changed").over(report_window).cast("int"))
        .groupBy("link", "version", "name", "country_id")
        .agg(
            F.min("report_date").alias("valid_from"),
            F.max("report_date").alias("last_seen"),
            count("*").alias("reports"),
        )
    )
    valid_to = (
        lead("valid_from")
        .over(Window.partitionBy("link").orderBy("version"))
        .alias("valid_to")
    )
    return versions.select(
        "link",
        "version",
        "name",
        "country_id",
        "valid_from",
        valid_to,
        "last_seen",
        "reports",
    )


def compare_consecutive_reports(lines: DataFrame) -> DataFrame:
    """Diff each report against the country's previous one: accounts that joined or left, and gains for the rest.

    A country's first report is skipped. Any line marks its link as present, but only accepted lines supply counters.
    An account present in both reports is ``unreadable`` unless it has counters in both.
    """
    report_keys = ["country_id", "report_date"]
    report_window = Window.partitionBy("country_id").orderBy("report_date")
    adjacent_dates = {
        "previous_date": lag("report_date"),
        "next_date": lead("report_date"),
    }
    reports = (
        lines.select(*report_keys)
        .distinct()
        .withColumns(
            {name: expr.over(report_window) for name, expr in adjacent_dates.items()}
        )
    )
    with_link = validate_export_lines(lines).filter(~_is_blank(col("link")))
    with_adjacent_dates = lookup(
        with_link, materialize(reports, "reports"), report_keys, "inner"
    )
    # Each line is used in two comparisons: as the later side for its own report and the earlier side for the next.
    sides = array(
        struct("report_date", "previous_date", lit(True).alias("later")),
        struct(
            col("next_date").alias("report_date"),
            col("report_date").alias("previous_date"),
            lit(False).alias("later"),
        ),
    )
    exploded = with_adjacent_dates.select(
        "country_id", "link", "typed", inline(sides)
    ).dropna(subset=[*report_keys, "previous_date"])
    is_later = col("later")
    gains = {
        f"{name}_gain": F.max(when(is_later, col("typed")[counter]))
        - F.max(when(~is_later, col("typed")[counter]))
        for name, counter in zip(("score", "exercises", "problems"), COUNTER_COLUMNS)
    }
    status = (
        when(bool_and(is_later), "joined")
        .when(~bool_or(is_later), "left")
        .when(gains["score_gain"].isNull(), "unreadable")
        .when(forall(array(*gains.values()), lambda gain: gain == 0), "unchanged")
        .otherwise("changed")
    )
    gain_columns = (gain.alias(name) for name, gain in gains.items())
    return exploded.groupBy(*report_keys, "link", "previous_date").agg(
        status.alias("status"), *gain_columns
    )


def group_accounts_by_shared_name(lines: DataFrame) -> DataFrame:
    """Group the accounts that ever shared a name within a country, directly or transitively.

    Name-based leaderboards can confuse any two accounts in a group. ``group_link`` is the group's minimum link.
    """
    with_link = lines.filter(col("link").isNotNull())
    names = with_link.filter(col("name") != "").select("country_id", "name", "link")
    # An edge from each account to the name's first holder gives the same connected components as all pairwise edges.
    first_holders = (
        names.distinct()
        .groupBy("country_id", "name")
        .agg(F.min("link").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup(
        names,
        materialize(first_holders, "shared-names"),
        ["country_id", "name"],
        "inner",
    )
    components = connected_components(edges.select("link", "first_holder")).toDF(
        "link", "group_link"
    )
    group_sizes = components.groupBy("group_link").agg(count("*").alias("group_size"))
    grouped = lookup(components, group_sizes, ["group_link"], "inner")
    return (
        with_link.select("link")
        .distinct()
        .join(grouped, "link", "left")
        .select(
            "link",
            coalesce("group_link", "link").alias("group_link"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")
