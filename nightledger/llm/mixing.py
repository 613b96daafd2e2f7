"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.totals import running_totals
from nightledger.session import new_run_folder
from nightledger.sources.tables import write_table

#: Words are runs of characters other than space and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>!]"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_text_weight(text: Column, words: Column) -> Column:
    """A document's quality weight, between 0.05 and 1: the fewer symbols among its words, the higher."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(_SYMBOLS)), F.lit(0))
    return F.greatest(F.lit(0.05), 1 - symbols / F.greatest(words, F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Words that each source gives to the mix, which is as large as all sources together.

    ``sizes`` has one row per source. Sources in code point order, null last, take the weights in
    turn. No source gives more than ``max_epochs`` times its size; what it can't give goes to the
    others by weight. With sources sorted by size per weight, the common level of words per unit of
    weight is the largest of those that result from capping the first 0, 1, 2, ... sources.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    sized = (sizes.withColumn("source_no", F.row_number().over(order) - 1)
             .withColumns({"weight": weight, "cap": F.col("source_size") * float(max_epochs)}))
    capped = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(capped), F.lit(0.0))) / F.sum("weight").over(rest)
    return (sized.withColumn("level", level)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .drop("weight", "cap", "level"))


def source_sizes(rows: DataFrame) -> DataFrame:
    """Each source's words, its rows, and how they spread over twenty classes of weight."""
    classes = rows.groupBy("source", F.ceil(F.col("weight") * 20).alias("class")).agg(
        F.count("*").alias("n"), F.avg("weight").alias("weight"), F.sum("size").alias("size"))
    return classes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("n").alias("source_rows"),
        F.collect_list(F.struct("n", F.col("weight").alias("rate"))).alias("classes"))


def piece_of(key: Column, rows_per_piece: int) -> Column:
    """The stretch of its source's order that a key lies in.

    Keys of one weight are exponential, so the classes of weight tell how many rows have smaller keys. That
    number grows with the key and is nearly the row's place, so stretches are alike whatever the weights are.
    """
    smaller = F.aggregate("classes", F.lit(0.0), lambda total, c: total + c["n"] * (1 - F.exp(-c["rate"] * key)))
    return F.floor(smaller / rows_per_piece)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3,
                seed: int = 0, rows_per_piece: int = 200_000) -> DataFrame:
    """Choose how often each document enters a mix in which sources have given weights.

    Needs columns ``doc_id``, ``text`` and ``source``; others are ignored. Each document draws an
    exponential key divided by its quality weight, so sorting a source by key is weighted sampling
    without replacement (Efraimidis and Spirakis). A source first gives all its documents as often
    as they fit into its target whole; the rest of the target is filled from the front of its order.
    Keys depend on the id and the seed alone, so reruns agree. Rows with a null source form a source
    of their own; documents without words have size 0 and come with the whole epochs; repeated rows
    count each; an empty table gives no rows. Returns doc_id, size, source_size, target, copies and
    taken, the words that the copies bring.
    """
    folder = new_run_folder(documents.sparkSession, "mixing")
    rows = write_table(
        documents.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
        .select("doc_id", "source", "size", plain_text_weight(F.col("text"), F.col("size")).alias("weight")),
        f"{folder}/rows")
    sources = write_table(source_targets(source_sizes(rows), weights, max_epochs), f"{folder}/sources")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    keyed = (rows.join(sources, rows["source"].eqNullSafe(sources["source"]))
             .withColumn("key", -F.log(uniform) / F.col("weight"))
             .select("doc_id", "size", "source_no", "source_size", "target", "key",
                     piece_of(F.col("key"), rows_per_piece).alias("piece")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    return (running_totals(keyed, "source_no", "piece", ["key", "doc_id", "size"], {"before": "size"})
            .withColumn("epochs", epochs)
            .withColumn("copies", (F.col("epochs") + (F.col("before") + F.col("size") / 2 < rest).cast("int")).cast("int"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
