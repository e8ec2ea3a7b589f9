"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlens.schemas import INPUT_SCHEMAS
from cohortlens.sources import files

DUCKDB_TO_SPARK_TYPE = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def make_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from records using an input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(INPUT_SCHEMAS[table_name])
    )


def frame(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from records using an input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), INPUT_SCHEMAS[table_name]
    )


def add_parquet_file(
    data_dir: Path, table_name: str, records: Iterable[Mapping]
) -> None:
    """Add one Parquet file to an input table in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_records(data_dir: Path, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Sort rows as tuples, nulls first. The sort key excludes floats, which may differ in their last digits."""

    def sort_key(record: tuple) -> list:
        return [
            (value is not None, value)
            for value in record
            if not isinstance(value, float)
        ]

    return sorted(map(tuple, records), key=sort_key)


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the ``expected`` rows, including duplicates, in any order."""
    actual, expected = rows(df), sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), (actual_row, expected_row)
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: Path) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB over ``data_dir`` and return its schema (in Spark's ``dtypes`` format) and rows."""
    with duckdb.connect() as conn:
        for path in data_dir.glob("*.parquet"):
            if path.stem in sql:
                parquet_glob = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{parquet_glob}')"
                )
        result = conn.sql(sql)
        spark_types = [
            DUCKDB_TO_SPARK_TYPE.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql``."""
    expected_dtypes, expected = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` text. Capturing stdout would interleave plans from concurrent threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def stop_before_commit(number: int) -> Iterator[None]:
    """Inject a failure between writing and committing the ``number``-th version, and expect the block to raise it."""
    original_commit = files.create_marker
    commit_counter = count(1)

    def commit_or_fail(*args):
        if next(commit_counter) == number:
            raise RuntimeError("stopped midway")
        original_commit(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped midway"
    ):
        patch.setattr(files, "create_marker", commit_or_fail)
        yield


def _is_close(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, (int, float)):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
