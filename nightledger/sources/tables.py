"""Writing derived relations as stored tables.

Stored tables cut lineage: a later job reads files from shared storage rather
than recomputing from raw, and a lost executor only costs a file re-read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Store a relation in full as Parquet at a new path and read it back.

    With ``cluster_by`` the rows are sorted by these columns inside each file.
    """
    if cluster_by:
        df = df.hint("rebalance", cluster_by[0]).sortWithinPartitions(*cluster_by)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: str,
                      cluster_by: Sequence[str] = (), dealt: bool = False) -> DataFrame:
    """Store a relation partitioned by one column, rows clustered inside files.

    A timestamp column is split by month; its exact bounds in the files' statistics
    let filters on it skip the others.

    The ``rebalance`` hint hash-partitions rows on the partition column and
    lets adaptive execution split an oversized partition value over several
    tasks and merge small ones, so each task writes few, well-sized files per
    partition value without a sampling pass over the input. Dates are dealt by
    week: rows of one key that differ in little but the date then travel side by
    side and compress well. Rows are sorted by the partition column and the
    clustering keys inside each task, which gives tight min/max statistics for
    pushdown; flags are one array until then, since each would take eight bytes of
    a sorted row. The read back keeps the original column order and types.

    ``dealt`` rows already lie in tasks of few dates each and are written from there.
    """
    part, rows = partition_by, df
    kinds = dict(df.dtypes)
    if kinds[partition_by].startswith("timestamp"):
        part = f"{partition_by}_month"
        rows = df.withColumn(part, F.trunc(partition_by, "month"))
    flags = [c for c in df.columns if kinds[c] == "boolean" and c not in (partition_by, *cluster_by)]
    packed = rows.withColumn("_flags", F.array(*flags)).drop(*flags)
    if dealt:
        pass
    elif kinds[partition_by] == "date":
        packed = packed.withColumn("_week", F.trunc(part, "week")).hint("rebalance", "_week").drop("_week")
    else:
        packed = packed.hint("rebalance", part)
    (packed.sortWithinPartitions(part, *cluster_by)
           .select(*[F.col("_flags")[flags.index(c)].alias(c) if c in flags else c for c in rows.columns])
           .write.mode("errorifexists")
           .option("compression", "zstd")
           .partitionBy(part)
           .parquet(path))
    # The schema is given, so an empty relation, which has no files, can be read too.
    return df.sparkSession.read.schema(rows.schema).parquet(path).select(*df.columns)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table."""
    return spark.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a relation under a name without storing it; SQL can then use
    it as a table and every read re-plans it with its consumers."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
