"""Explicit schemas for the input and report tables, so readers never need schema inference."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Maps each per-year metric to its cumulative end-of-year metric.
PERIOD_TO_CUMULATIVE_METRIC = {
    "signups_per_year": "cumulative_accounts_eoy",
    "points_gained_per_year": "cumulative_points_eoy",
    "exercises_completed_per_year": "cumulative_exercises_eoy",
    "problems_solved_per_year": "cumulative_problems_eoy",
}
PERIOD_METRICS = tuple(PERIOD_TO_CUMULATIVE_METRIC)
CUMULATIVE_METRICS = tuple(PERIOD_TO_CUMULATIVE_METRIC.values())
METRICS = tuple(
    metric for pair in PERIOD_TO_CUMULATIVE_METRIC.items() for metric in pair
)
ACTIVITY_METRICS = PERIOD_METRICS[1:]

# Period metrics that are row counts. Only points can be large enough to overflow.
COUNT_METRICS = tuple(
    metric for metric in PERIOD_METRICS if metric != "points_gained_per_year"
)

# Account counters shown on a profile page.
COUNTER_COLUMNS = ("score", "exercises_completed", "problems_solved")


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def validate_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise ``SchemaMismatchError`` listing every declared column that is missing or has the wrong type in ``df``."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")


COUNTRIES_SCHEMA = table(country_id=LONG, country_name=STRING)

STORED_PAGES_SCHEMA = table(
    fetch_id=LONG, url=STRING, fetched_at=TIMESTAMP_NTZ, status=INT, html=STRING
)

RAW_PROFILES_SCHEMA = table(
    fetch_id=LONG,
    fetched_at=TIMESTAMP_NTZ,
    country_id=LONG,
    href=STRING,
    listing_name=STRING,
    name_raw=STRING,
    score_raw=STRING,
    exercises_raw=STRING,
    problems_raw=STRING,
    evolution_text=STRING,
    visit_raw=STRING,
)

RAW_ACTIVITY_SCHEMA = table(
    fetch_id=LONG,
    row_pos=INT,
    fetched_at=TIMESTAMP_NTZ,
    link=STRING,
    name=STRING,
    country_id=LONG,
    points_raw=STRING,
    date_raw=STRING,
    label=STRING,
)

MEMBERS_SCHEMA = table(
    link=STRING,
    name=STRING,
    country_id=LONG,
    score=LONG,
    exercises_completed=LONG,
    problems_solved=LONG,
    signup_date=DATE,
    gender=STRING,
)

ACTIVITY_SCHEMA = table(
    link=STRING,
    name=STRING,
    country_id=LONG,
    event_date=DATE,
    year=INT,
    points=LONG,
    event_type=STRING,
)

MEMBER_EXPORTS_SCHEMA = table(
    line_id=LONG,
    report_date=DATE,
    country_id=LONG,
    name=STRING,
    link=STRING,
    score=STRING,
    exercises_completed=STRING,
    problems_solved=STRING,
    sign_up_date=STRING,
    gender_inferred=STRING,
)

INPUT_SCHEMAS = {
    "countries": COUNTRIES_SCHEMA,
    "stored_pages": STORED_PAGES_SCHEMA,
    "raw_profiles": RAW_PROFILES_SCHEMA,
    "raw_activity": RAW_ACTIVITY_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "activity": ACTIVITY_SCHEMA,
    "member_exports": MEMBER_EXPORTS_SCHEMA,
}

YEARLY_METRICS_SCHEMA = table(country_id=LONG, year=INT, **dict.fromkeys(METRICS, LONG))

SNAPSHOT_SCHEMAS = {
    "members": MEMBERS_SCHEMA,
    "activity": ACTIVITY_SCHEMA,
    "yearly_metrics": YEARLY_METRICS_SCHEMA,
    "yearly_metrics_by_gender": table(
        country_id=LONG, year=INT, gender=STRING, metric=STRING, value=LONG
    ),
    "top_member": table(country_id=LONG, year=INT, name=STRING, points_gained=LONG),
    "top_member_by_gender": table(
        country_id=LONG, year=INT, gender=STRING, name=STRING, points_gained=LONG
    ),
    "scalars": table(
        country_id=LONG,
        first_year=INT,
        country_count=LONG,
        num_pages=INT,
        as_of_year=INT,
    ),
}
