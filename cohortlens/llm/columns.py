"""Column helpers for operators that add columns to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
)

from cohortlens.functions.names import unique_column_name


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` reads it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``docs`` as a column, replacing any existing column with the same name."""
    temp_col = unique_column_name("_result", docs)
    df = docs.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def record(**fields: Column) -> Column:
    """Build a struct column from the named ``fields``."""
    return struct(*(value.alias(name) for name, value in fields.items()))
