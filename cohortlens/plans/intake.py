"""Jobs that validate incoming or outgoing data and store invalid rows for inspection."""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortlens.operators.exports import validate_export_lines
from cohortlens.operators.quality import offending_rows, count_violations
from cohortlens.schemas import ACTIVITY_SCHEMA, MEMBERS_SCHEMA, validate_schema
from cohortlens.settings import AS_OF_YEAR, DEFAULT_SITE, Site
from cohortlens.sources.scratch import materialize
from cohortlens.sources.stored_table import publish_table
from cohortlens.sources.versions import new_version

EXPORT_LINE_COLUMNS = ("line_id", "report_date", "link", "name", "country_id")


def import_member_exports(
    lines: DataFrame, import_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split exported member lines into a typed table and a quarantine table, write both and read them back.

    The quarantine table keeps each line's raw text and rejection ``reason``. Both tables are committed atomically,
    so every line is in exactly one.
    """
    spark = lines.sparkSession
    validated = materialize(validate_export_lines(lines), "checked-lines")
    outputs = {
        "accepted": validated.filter(col("reason").isNull()).select(
            *EXPORT_LINE_COLUMNS, "typed.*"
        ),
        "quarantine": validated.filter(col("reason").isNotNull()).drop("typed"),
    }
    with new_version(spark, import_dir) as version_dir:
        for name, df in outputs.items():
            df.write.parquet(posixpath.join(version_dir, name))
    accepted, quarantine = (
        spark.read.schema(df.schema).parquet(posixpath.join(version_dir, name))
        for name, df in outputs.items()
    )
    return accepted, quarantine


def validate_snapshot(
    members: DataFrame,
    activity: DataFrame,
    violations_dir: str,
    site: Site = DEFAULT_SITE,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Write the rows that violate a rule to ``violations_dir`` and return violation counts per country and rule.

    Raises ``SchemaMismatchError`` before writing if a column is missing or has the wrong type.
    """
    validate_schema(members, MEMBERS_SCHEMA, "members")
    validate_schema(activity, ACTIVITY_SCHEMA, "activity")
    violations_df = offending_rows(members, activity, as_of_year, site.points_cap)
    return count_violations(publish_table(violations_df, violations_dir))
