"""Helpers for building small test corpora and running reference SQL against the sample corpus."""

import random
import string
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import DUCKDB_TO_SPARK_TYPE, assert_same_rows


def make_corpus_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    id_col: str = "doc_id",
    **columns: list,
) -> DataFrame:
    """Build a two-partition DataFrame of ``texts`` with sequential IDs from 0 and any extra ``columns``."""
    texts = pa.array(list(texts), pa.string())
    table = pa.table(
        {id_col: pa.array(range(len(texts)), pa.int64()), "text": texts, **columns}
    )
    return spark.createDataFrame(table).coalesce(2)


def by_id(result: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dicts sorted by ``doc_id``."""
    return result.toArrow().sort_by("doc_id").to_pylist()


def column(result: DataFrame, name: str) -> list:
    """Collect one column of a small DataFrame, sorted by ``doc_id``."""
    return [row[name] for row in by_id(result.select("doc_id", name))]


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are very unlikely to collide with each other or with real words."""
    return ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count)]


def run_corpus_sql(
    sql: str, data_dir: Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL against the documents table and return its schema (in Spark ``dtypes`` format) and rows."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        conn.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{data_dir}/documents.parquet')"
        )
        relation = conn.sql(sql)
        return [
            (name, DUCKDB_TO_SPARK_TYPE[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types)
        ], relation.fetchall()


def assert_columns_match_sql(result: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the leading columns of ``result`` match the names, types and rows returned by ``sql``."""
    expected_dtypes, expected_rows = run_corpus_sql(sql, data_dir)
    assert result.dtypes[: len(expected_dtypes)] == expected_dtypes, (
        result.dtypes,
        expected_dtypes,
    )
    assert_same_rows(result.select(*dict(expected_dtypes)), expected_rows)
