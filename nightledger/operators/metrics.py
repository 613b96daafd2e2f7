"""Shares, rankings and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def round_half_away(c: Column, digits: int = 2) -> Column:
    """Round half away from zero (Spark's ROUND on doubles is HALF_UP)."""
    return F.round(c, digits)


def percent(part: Column, whole: Column, digits: int | None = 2) -> Column:
    """100 * part / whole, NULL when whole is 0 or NULL; optionally rounded."""
    pct = F.try_divide(F.lit(100.0) * part, F.nullif(whole, F.lit(0)))
    return pct if digits is None else round_half_away(pct, digits)


def share_of_total(df: DataFrame, partition: Sequence[str], value: str,
                   total_name: str, pct_name: str, digits: int | None = 2) -> DataFrame:
    """Append each partition's total of ``value`` and every row's percentage of it.

    Totals are an aggregate joined back on the partition keys rather than a
    window, so a large partition is summed map-side instead of in one task.
    NULL partition keys join null-safely.
    """
    totals = df.groupBy(*partition).agg(F.sum(value).alias(total_name))
    cond = [df[c].eqNullSafe(totals[c]) for c in partition]
    joined = df.join(totals, cond, "left").select(df["*"], totals[total_name])
    return joined.withColumn(pct_name, percent(F.col(value), F.col(total_name), digits))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    n: int, rank_name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered from 1.

    ``row_number() <= n`` plans as a WindowGroupLimit, which cuts every group
    to ``n`` rows map-side before the shuffle, so a huge group costs no more
    than ``n`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= n))


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The best row per group by ``order`` (ties broken by the order given)."""
    return top_n_per_group(df, group, order, 1, "_rn").drop("_rn")


def rank_by_value(df: DataFrame, group: Sequence[str], value: str,
                  descending: bool = True, rank_name: str = "rank") -> DataFrame:
    """Append ``1 + (rows of the same group with a strictly better value)``,
    better meaning higher (``descending``) or lower.

    Same result as ``rank()`` over ``Window.partitionBy(group).orderBy(value)``
    for non-NULL values (a NULL value is never better, so it ranks 1), but no
    task has to hold a whole group -- ``group`` may even be empty:

    1. rows fold into a histogram of (group, value) -> count (map-side);
    2. the histogram is range-partitioned on (group, value in rank order), so a
       huge group spans many partitions, and checkpointed so partition ids
       stay fixed if a task is recomputed;
    3. within a (partition, group) slice a running sum counts higher values,
       and a small window over per-slice totals adds the counts of earlier
       slices of the same group.
    """
    from nightledger.session import shared_folder

    shared_folder(df.sparkSession)
    # Ranks join back on the value itself, so both sides must see the same sums.
    df = df.checkpoint()
    gcols = list(group)
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*gcols, value).agg(F.count(F.lit(1)).alias("_c")))
    order = F.col(value).desc() if descending else F.col(value).asc()
    part = (hist.repartitionByRange(*[F.col(c).asc_nulls_first() for c in gcols], order)
            .withColumn("_pid", F.spark_partition_id())
            .checkpoint())
    totals = part.groupBy("_pid", *gcols).agg(F.sum("_c").alias("_t"))
    ow = (Window.partitionBy(*gcols).orderBy("_pid")
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_pid", *gcols, F.coalesce(F.sum("_t").over(ow), F.lit(0))
                            .alias("_off"))
    iw = (Window.partitionBy("_pid", *gcols).orderBy(order)
          .rowsBetween(Window.unboundedPreceding, -1))
    within = part.withColumn("_before", F.coalesce(F.sum("_c").over(iw), F.lit(0)))
    keyed = within.join(offsets, [within["_pid"] == offsets["_pid"],
                                  *[within[c].eqNullSafe(offsets[c]) for c in gcols]])
    ranks = keyed.select(*[within[c] for c in gcols], within[value],
                         (F.lit(1) + offsets["_off"] + within["_before"]).alias("_rank"))
    cond = [df[c].eqNullSafe(ranks[c]) for c in gcols] + [df[value] == ranks[value]]
    out = df.join(ranks, cond, "left")
    return out.select(df["*"], F.coalesce(ranks["_rank"], F.lit(1)).cast("int").alias(rank_name))
