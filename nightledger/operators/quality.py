"""Generic data checks. Each returns its violating rows; empty means pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Non-NULL values (or key tuples) that occur on two or more rows."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    return (present.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
                   .where(F.col("row_count") > 1))


def rows_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of rows of every key tuple (NULLs included)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key tuples (NULLs included) that occur on two or more rows."""
    return rows_by_key(df, keys).where(F.col("row_count") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside ``values`` with their row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*values))
              .groupBy(column).agg(F.count(F.lit(1)).alias("row_count")))


def check_rows(df: DataFrame, violation: Column) -> DataFrame:
    """Rows for which a boolean rule is true (NULL never violates)."""
    return df.where(F.coalesce(violation, F.lit(False)))
