"""Column name helpers for DataFrames that may contain arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Append underscores to the lowercase name ``candidate`` until it collides with no column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return col(quoted(name))
