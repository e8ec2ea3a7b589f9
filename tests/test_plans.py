"""Check that every query handles empty tables and has a physical plan that scales to large inputs."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from cohortlens.queries.catalog import discover_queries
from cohortlens.schemas import INPUT_SCHEMAS
from tests.support import add_parquet_file, get_physical_plan

QUERIES = discover_queries()

# The only queries whose final result is computed in Python workers (needed for HTML parsing or matrix multiplication).
QUERIES_ENDING_IN_PYTHON = {"problem_pairs"}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        add_parquet_file(data_dir, name, [])
    return data_dir


@pytest.fixture(scope="module")
def written_plans():
    """Capture the physical plan of every Parquet write by session, including intermediate tables."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        plans[writer._df.sparkSession].append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


@pytest.fixture(scope="module")
def empty_runs(start_cases, spark, empty_dir, written_plans):
    def run_query(name):
        session = spark.newSession()
        result = QUERIES[name](session, str(empty_dir))
        return get_physical_plan(result), written_plans[session], result.collect()

    return start_cases(test_empty_tables_give_no_rows_and_a_sound_plan, run_query)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_no_rows_and_a_sound_plan(empty_runs, name):
    final_plan, intermediate_plans, result_rows = empty_runs[name].result()
    assert result_rows == []
    for plan in (*intermediate_plans, final_plan):
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert bool(re.search("ArrowEvalPython|InArrow", final_plan)) == (
        name in QUERIES_ENDING_IN_PYTHON
    )


def test_report_parses_pages_once_and_writes_activity_once(
    spark, odd_dir, written_plans
):
    session = spark.newSession()
    QUERIES["country_report"](session, str(odd_dir))
    assert sum("ArrowEvalPython" in plan for plan in written_plans[session]) == 1
    assert sum("event_date" in plan for plan in written_plans[session]) == 1


def find_table_scans(plan, table):
    """Return the description of each Parquet scan of ``table`` in a formatted plan."""
    return [
        node
        for node in plan.split("\n\n")
        if "Scan parquet" in node and f"{table}.parquet" in node
    ]


@pytest.mark.parametrize(
    ("name", "table", "columns", "pushed"),
    [
        (
            "yearly_metrics",
            "activity",
            "country_id year points event_type",
            "IsNotNull(year)",
        ),
        (
            "yearly_metrics_by_gender",
            "activity",
            "link country_id year points event_type",
            "IsNotNull(year)",
        ),
        (
            "podium_points",
            "activity",
            "link name country_id year points",
            "LessThanOrEqual(year,2025)",
        ),
        (
            "points_distribution",
            "activity",
            "link name country_id year points",
            "LessThanOrEqual(year,2025)",
        ),
        (
            "gender_share",
            "activity",
            "link country_id year points event_type",
            "IsNotNull(year)",
        ),
        (
            "time_to_first_problem",
            "activity",
            "link country_id event_date event_type",
            "EqualTo(event_type,problem)",
        ),
        (
            "rolling_active_members",
            "activity",
            "link country_id event_date points",
            "IsNotNull(event_date)",
        ),
    ],
)
def test_large_table_is_scanned_once_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir, name, table, columns, pushed
):
    (scan,) = find_table_scans(
        get_physical_plan(QUERIES[name](spark, str(sample_dir))), table
    )
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == columns.split()
    assert pushed in scan


@pytest.mark.parametrize("name", ["top_n", "top_n_by_gender", "site_top_accounts"])
def test_leaderboards_apply_window_group_limit_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(QUERIES[name](spark, str(sample_dir))),
    )
