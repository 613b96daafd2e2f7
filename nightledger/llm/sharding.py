"""Shards of nearly equal size, by splitters drawn from a size-weighted sample."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.totals import running_totals
from nightledger.session import new_run_folder
from nightledger.sources.tables import write_table

_DRAWS_PER_RANGE = 32


def range_number(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted splitters are at most ``key``.

    Two steps, first among every so many splitters and then between two of those, keep the
    work for a row at the square root of their number.
    """
    if not splitters:
        return F.lit(0)
    step = math.isqrt(len(splitters)) + 1
    heads = F.array(*[F.lit(x) for x in splitters[::step]])
    chunks = F.array(*[F.array(*[F.lit(x) for x in splitters[i : i + step]]) for i in range(0, len(splitters), step)])
    chunk = F.size(F.filter(heads, lambda x: x <= key))
    within = F.size(F.filter(F.element_at(chunks, F.greatest(chunk, F.lit(1))), lambda x: x <= key))
    return F.when(chunk == 0, 0).otherwise((chunk - 1) * step + within)


def sample_splitters(rows: DataFrame, ranges: int, total: int) -> list[int]:
    """Quantiles of the keys in a sample that draws each row with a chance in proportion to its size.

    The draw depends on the row alone, so a repeated task draws the same rows. One short array
    comes back, whatever the size of the table.
    """
    if ranges < 2 or not total:
        return []
    chance = F.col("size") * (ranges * _DRAWS_PER_RANGE / total)
    draw = F.pmod(F.xxhash64("doc_id", "size", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    quantiles = [i / ranges for i in range(1, ranges)]
    found = (rows.where(draw < chance)
             .agg(F.percentile_approx("key", quantiles, 100 * ranges)).first()[0])
    return sorted(set(found or []))


def shard_documents(documents: DataFrame, shards: int, rows_per_range: int = 1_000_000) -> DataFrame:
    """Deal all documents out to ``shards`` shards whose sizes in bytes are nearly equal.

    Needs columns ``doc_id`` and ``text``; others are ignored. A document's size is the UTF-8
    length of its text plus 8 bytes for its id; a null text has length 0. Documents are laid in
    the order of a hash of their text, so equal texts are neighbours and mostly share a shard.
    Sampled splitters cut this order into ranges, of which one that proves overfull (many copies
    of one text share a key) is subdivided by a hash of the id. Exact totals over ranges then
    tell where each document lies in the whole, and the shard is the one that holds its middle:
    no shard is off by more than one document. An empty table gives no rows; repeated rows count
    each. Returns doc_id, size, text_crc32, shard and slot, the place within the shard from 0.
    """
    folder = new_run_folder(documents.sparkSession, "sharding")
    text = F.coalesce("text", F.lit(""))
    rows = write_table(documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), f"{folder}/rows")
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    splitters = sample_splitters(rows, max(shards, math.ceil(n / rows_per_range)), total)
    ranged = rows.withColumn("range", range_number(F.col("key"), splitters))
    usual = max(1, 2 * n // (len(splitters) + 1))
    overfull = (ranged.groupBy("range").count().where(F.col("count") > usual)
                .select("range", F.ceil(F.col("count") / usual).alias("parts")))
    # Parts of a range come one after the other; the fraction keeps them within it.
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts") / F.col("parts"), F.lit(0.0))
    placed = running_totals(
        ranged.join(overfull, "range", "left")
        .select("doc_id", "size", "text_crc32", "key", (F.col("range") + part).alias("piece"),
                F.lit(1).alias("one"), F.lit(0).alias("all")),
        "all", "piece", ["key", "doc_id", "size"], {"bytes_before": "size", "rows_before": "one"})
    middle = F.col("bytes_before") + F.col("size") / 2
    placed = write_table(placed.withColumn(
        "shard", F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int")),
        f"{folder}/placed")
    first = placed.groupBy("shard").agg(F.min("rows_before").alias("first"))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("first")).alias("slot"))
