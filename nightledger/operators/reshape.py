"""Long/wide reshaping: explode lists, standardize values, pivot to flags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import flag_name


def explode_distinct(df: DataFrame, keys: Sequence[str], list_col: str,
                     value_name: str) -> DataFrame:
    """One row per distinct (keys, element); NULL or empty lists give no rows.

    The rows are dealt by their keys alone, so grouping them by these takes no further shuffle.
    """
    return (df.select(*keys, F.explode(F.array_distinct(list_col)).alias(value_name))
              .repartition(*keys).distinct())


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows by their keys to as many tasks as the session's shuffle partitions.

    Ids and dates take little room when shuffled, so adaptive execution would merge many
    millions of them into one task, whose groups then need gigabytes. A given number is kept.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


@dataclass(frozen=True)
class Rule:
    """A standardization rule: every group in ``all_of`` must have at least one
    of its substrings in the value; then the value becomes ``outputs``."""

    all_of: tuple[tuple[str, ...], ...]
    outputs: tuple[str, ...]

    def condition(self, value: Column) -> Column:
        cond = None
        for group in self.all_of:
            any_hit = None
            for needle in group:
                hit = value.contains(needle)
                any_hit = hit if any_hit is None else (any_hit | hit)
            cond = any_hit if cond is None else (cond & any_hit)
        return cond


def standardize_values(df: DataFrame, value_col: str, rules: Sequence[Rule]) -> DataFrame:
    """Replace ``value_col`` by the outputs of the first matching rule.

    A rule may emit several values, so a row can become several rows; values
    no rule matches (NULL included) pass unchanged. Nothing is deduplicated.
    The rule chain compiles to one CASE expression feeding ``explode``.
    """
    value = F.col(value_col)
    mapped = None
    for rule in rules:
        out = F.array(*[F.lit(v) for v in rule.outputs])
        cond = rule.condition(value)
        mapped = F.when(cond, out) if mapped is None else mapped.when(cond, out)
    fallback = F.array(value)
    mapped = fallback if mapped is None else mapped.otherwise(fallback)
    others = [c for c in df.columns if c != value_col]
    return df.select(*others, F.explode(mapped).alias(value_col)).select(*df.columns)


def value_domain(df: DataFrame, value_col: str) -> list[str]:
    """Sorted distinct non-NULL values of a column, for naming pivot columns."""
    rows = df.where(F.col(value_col).isNotNull()).select(value_col).distinct().collect()
    return sorted(r[0] for r in rows)


def free_name(name: str, taken: Sequence[str], prefix: str) -> str:
    """The name itself, or with a prefix if it is taken."""
    while name in taken:
        name = prefix + name
    return name


def flag_columns(values: Sequence[str], reserved: Sequence[str] = (), prefix: str | None = None) -> dict[str, list[str]]:
    """The values behind each flag column; those that share a name share the flag.

    A name that is reserved for another column gets the prefix; without one it fails.
    """
    columns: dict[str, list[str]] = {}
    for v in values:
        name = flag_name(v)
        if name in reserved and prefix is None:
            raise ValueError(f"flag column {name!r} for value {v!r} collides with another column")
        columns.setdefault(name, []).append(v)
    for name in [name for name in columns if name in reserved]:
        columns[free_name(name, [*reserved, *columns], prefix)] = columns.pop(name)
    return columns


def pivot_flags(df: DataFrame, keys: Sequence[str], value_col: str,
                values: Sequence[str] | None = None,
                reserved: Sequence[str] = (), prefix: str | None = None) -> DataFrame:
    """One row per group of ``keys`` with one boolean column per value.

    A flag is true when the group holds the value, false when the group holds
    only other values, NULL when the group holds only NULLs. The comparison is
    exact (case-sensitive); columns are named by :func:`flag_name` in sorted
    value order, and values with the same name share a column; a reserved name gets
    the ``prefix``, or fails without one. The group's values are gathered once into a set (partial
    aggregation map-side) and each flag is a lookup, so hundreds of flags do
    not mean hundreds of aggregate buffers.
    """
    if values is None:
        values = value_domain(df, value_col)
    columns = flag_columns(values, reserved=[*keys, *reserved], prefix=prefix)
    grouped = df.groupBy(*keys).agg(
        F.collect_set(value_col).alias("_values"),
        F.count(value_col).alias("_non_null"))
    has_any = F.col("_non_null") > 0
    flags = [F.when(has_any, F.arrays_overlap("_values", F.array(*[F.lit(v) for v in shared])))
             .alias(name) for name, shared in columns.items()]
    return grouped.select(*keys, *flags)
