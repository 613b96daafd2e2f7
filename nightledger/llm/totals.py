"""Running totals over ordered groups of any size, spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, group: str, piece: str, order: list[Column | str],
                   values: dict[str, str]) -> DataFrame:
    """Add, for every ``total: value`` of ``values``, the sum of the value over all earlier rows of the group.

    ``piece`` numbers consecutive stretches of the order, so that no task needs more than one
    stretch: totals inside a stretch come from a window over it, totals of the stretches before
    it from a small table with one row per stretch. Neither ``group`` nor ``piece`` may be null.
    """
    before = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, piece)
              .agg(*[F.sum(value).alias(f"_{total}") for total, value in values.items()])
              .select(group, piece, *[F.coalesce(F.sum(f"_{total}").over(before), F.lit(0)).alias(f"_{total}")
                                      for total in values]))
    inside = Window.partitionBy(group, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.select("*", *[F.coalesce(F.sum(value).over(inside), F.lit(0)).alias(total)
                               for total, value in values.items()])
            .join(starts, [group, piece])
            .withColumns({total: F.col(total) + F.col(f"_{total}") for total in values})
            .drop(*[f"_{total}" for total in values]))
