"""Time-aware operators: validity intervals, point-in-time joins, runs of days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_day() -> Column:
    return F.expr("INTERVAL 1 DAY")


def as_of_timestamp(as_of: dt.date | str | None) -> Column:
    """Midnight of the as-of date as timestamp_ntz; today when None."""
    day = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return day.cast("timestamp_ntz")


def neighbor_values(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    values: Sequence[str], direction: str = "next",
                    bucket: Column | None = None, prefix: str | None = None) -> DataFrame:
    """Append the next (or previous) row's ``values`` within each key, in ``order``.

    Equivalent to ``lead``/``lag`` over ``Window.partitionBy(keys)``, but safe
    when one key holds a large share of all rows: rows are first split into
    (key, bucket) groups -- by default the calendar day of the first order
    column -- and neighbours are found inside each bucket; the first/last
    row of every bucket is summarised with an aggregate, and only those
    summaries (one per key and bucket) are windowed per key, so no task ever
    holds all rows of a key. Rows tied on ``order`` are ordered by a hash of
    their values, so the result is one consistent order of the rows. The
    summaries grow with the history, so they are merged and never broadcast.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    keys = list(keys)
    prefix = prefix or f"{direction}_"
    bucket = F.to_date(F.col(order[0])) if bucket is None else bucket
    tie = F.xxhash64(*[F.col(v) for v in values])
    payload = F.struct(*[F.col(v) for v in values])
    staged = df.withColumns({"_nb_bucket": bucket, "_nb_tie": tie})
    sort = [*[F.col(c).asc_nulls_last() for c in order], F.col("_nb_tie").asc()]
    w = Window.partitionBy(*keys, "_nb_bucket").orderBy(*sort)
    inside = (F.lead if direction == "next" else F.lag)(payload).over(w)
    staged = staged.withColumn("_nb_inside", inside)
    # First and last row of each bucket, then the neighbouring bucket's edge.
    # The edge key sorts NULLs last, exactly like the window above.
    edge_key = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in order],
                        F.col("_nb_tie"))
    edges = staged.groupBy(*keys, "_nb_bucket").agg(
        F.min_by(payload, edge_key).alias("_first"),
        F.max_by(payload, edge_key).alias("_last"))
    bw = Window.partitionBy(*keys).orderBy(F.col("_nb_bucket").asc_nulls_last())
    across = (F.lead("_first").over(bw) if direction == "next" else F.lag("_last").over(bw))
    edges = edges.select(*keys, "_nb_bucket", across.alias("_nb_across"))
    joined = staged.join(edges.hint("merge"), [*keys, "_nb_bucket"], "left")
    neighbour = F.coalesce(F.col("_nb_inside"), F.col("_nb_across"))
    return joined.select(*df.columns, *[neighbour[v].alias(f"{prefix}{v}") for v in values])


def validity_intervals(df: DataFrame, key: str | Sequence[str], ts: str, as_of=None,
                       tie_break: Sequence[str] = (),
                       from_name: str = "valid_from", to_name: str = "valid_to") -> DataFrame:
    """Changelog rows -> versions with inclusive validity bounds.

    Each row is valid from its own timestamp through exactly one day before
    the next row of its key, time of day kept; the last row of a key is valid
    through midnight of ``as_of``. Rows tied on the timestamp follow one
    another (``tie_break`` orders them when given), so all but the last of a
    tie end one day before their own start. Identical neighbours are not merged.
    The next row is found with :func:`neighbor_values`, so a key with a very
    long history is split by day rather than sorted in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    with_next = neighbor_values(df, keys, [ts, *tie_break], [ts], "next", prefix="_next_")
    next_ts = F.col(f"_next_{ts}")
    return with_next.withColumns({
        from_name: F.col(ts),
        to_name: F.coalesce(next_ts - one_day(), as_of_timestamp(as_of)),
    }).drop(f"_next_{ts}")


def first_covered_day(valid_from: Column) -> Column:
    """First date whose midnight is at or after ``valid_from``."""
    day = F.to_date(valid_from)
    return F.when(valid_from == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def point_in_time_join(fact: DataFrame, history: DataFrame, key: str, at: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       how: str = "left", bucket_name: str | None = None) -> DataFrame:
    """Join each fact row to every history row of its key valid at its date.

    A history row matches when ``valid_from <= at (midnight) <= valid_to``.
    Left join by default: facts without a match keep NULL history columns.

    Instead of a join on the key alone with a range filter, history rows are
    spread over the calendar months they cover and the join is an equi-join on
    (key, month): a key with a long calendar or many versions is split into
    monthly buckets, and each bucket pairs at most a month of facts with the
    versions of that month. Inverted intervals cover no day and never match.

    With ``bucket_name`` the month bucket is returned under that name; a
    later aggregation grouped by (key, bucket, ...) then reuses the join's
    partitioning instead of shuffling again.
    """
    hist_cols = [c for c in history.columns if c != key]
    first_day = first_covered_day(F.col(valid_from))
    last_day = F.to_date(F.col(valid_to))
    months = F.when(
        first_day <= last_day,
        F.sequence(F.trunc(first_day, "month"), F.trunc(last_day, "month"),
                   F.expr("INTERVAL 1 MONTH")))
    h = (history
         .withColumn("_pit_month", F.explode(months))
         .withColumnRenamed(key, "_pit_key"))
    f = fact.withColumn("_pit_month", F.trunc(F.col(at), "month"))
    at_ts = f[at].cast("timestamp_ntz")
    cond = ((f[key] == h["_pit_key"]) & (f["_pit_month"] == h["_pit_month"])
            & (h[valid_from] <= at_ts) & (at_ts <= h[valid_to]))
    joined = f.join(h, cond, how)
    bucket = [f["_pit_month"].alias(bucket_name)] if bucket_name else []
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined.select(*[f[c] for c in fact.columns], *bucket)
    return joined.select(*[f[c] for c in fact.columns], *[h[c] for c in hist_cols], *bucket)


def consecutive_runs(df: DataFrame, key: str, day: str,
                     first_values: Sequence[str] = ()) -> DataFrame:
    """Gaps and islands over dates: one row per run of consecutive days per key.

    A row starts a new run unless the previous row of its key (in date order)
    is exactly one day earlier, so a repeated date also starts one. Output:
    key, run_start, run_end, run_days and each ``first_values`` column taken
    from the run's first row. Windows are partitioned by the key; on a daily
    table a key holds at most one row per calendar day.
    """
    w = Window.partitionBy(key).orderBy(F.col(day).asc())
    prev = F.lag(day).over(w)
    starts = F.when(prev.isNull() | (F.datediff(F.col(day), prev) != 1), 1).otherwise(0)
    flagged = df.select(key, day, *first_values, starts.alias("_starts"))
    numbered = flagged.withColumn(
        "_run", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(key, "_run").agg(
                F.min(day).alias("run_start"),
                F.max(day).alias("run_end"),
                F.count(F.lit(1)).alias("run_days"),
                *[F.min_by(c, F.col(day)).alias(c) for c in first_values])
            .drop("_run"))
