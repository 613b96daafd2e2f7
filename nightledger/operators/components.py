"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.session import new_run_folder
from nightledger.sources.tables import write_table


def _to_smallest(links: DataFrame) -> DataFrame:
    """Move every node's larger neighbours to its smallest one (the "large star")."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(smallest, "node")
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct())


def _to_lower(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these (the "small star")."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    return (links.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(smallest.select("high", "least")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """For every linked node the smallest node of its component, as columns ``node`` and ``component``.

    ``links`` has two columns of one orderable type; direction, repeats, nulls and links of a node to
    itself don't matter. Alternating stars (Kiveris and others, 2014) halve distances, so a chain of n
    links takes about log(n) rounds. Each round is stored in the shared folder, and the loop ends when
    a round changes nothing.
    """
    folder = new_run_folder(links.sparkSession, "components")
    a, b = (F.col(f"`{name}`") for name in links.columns)
    current = write_table(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), f"{folder}/0")
    state, before, part = None, (), 0
    while state != before:
        before, part = state, part + 1
        current = write_table(_to_lower(_to_smallest(current)), f"{folder}/{part}")
        # Wrap-around sums of hashes tell apart any two sets of links that matter here.
        state = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                                  F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())
    stars = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
