"""Documents linked by the Jaccard similarity of their word n-grams, found with signature trees."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.signature_tree import SignatureTree
from nightledger.llm.words import SPACES, Words, mix, run_hashes, word_slices
from nightledger.operators.components import connected_components
from nightledger.session import new_run_folder
from nightledger.sources.tables import write_table

#: A sketch is the smallest hash in each of BANDS * ROWS equal ranges of hashes. Two sets meet if all
#: hashes of a band agree. At a similarity of 0.75 no band agrees with a chance of 1 in 80 million.
BANDS, ROWS = 48, 4
_BINS = BANDS * ROWS
_DONORS = mix(np.arange(4096 * _BINS, dtype=np.uint64) + np.uint64(1)).reshape(4096, _BINS) % np.uint64(_BINS)
_LEAF = 64
#: Up to so many clustered documents (16 bytes each) are sent to where the texts are; beyond, texts are shuffled.
_SENT_ROWS = 2_000_000


def ngram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each document as sorted hashes, one document after the other, and their bounds.

    A document with fewer words has one n-gram, the whole sequence.
    """
    documents = len(words.first) - 1
    owner = np.repeat(np.arange(documents), np.diff(words.first))
    grams = run_hashes(words.hash, n)
    whole = np.flatnonzero(owner[: len(grams)] == owner[len(owner) - len(grams) :])
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < n))
    grams = np.concatenate([grams[whole], np.array(
        [run_hashes(words.hash[words.of(i)], words.first[i + 1] - words.first[i])[0] for i in short], np.uint64)])
    owner = np.concatenate([owner[whole], short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])])[: len(grams)]
    return grams[new], np.searchsorted(owner[new], np.arange(documents + 1))


def sketches(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of bins for each non-empty set. An empty bin takes the value of another, in an order that all sets share."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bins = ((grams >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    place = owner * _BINS + bins
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])[: len(place)])
    out = np.zeros((len(bounds) - 1) * _BINS, np.uint64)
    filled = np.zeros(len(out), bool)
    out[place[first]], filled[place[first]] = grams[first], True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(bounds) > 0, _BINS))
    for donors in _DONORS:
        if not len(empty):
            break
        donor = empty // _BINS * _BINS + donors[empty % _BINS].astype(np.int64)
        found = filled[donor]
        out[empty[found]] = out[donor[found]]
        empty = empty[~found]
    return out.reshape(-1, _BINS)


def _sketched(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, words in word_slices(batch.column(1), SPACES, lower=True):
            grams, bounds = ngram_sets(words, n)
            rows = sketches(grams, bounds)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
            sizes = np.diff(bounds)
            bands = np.zeros((len(rows), BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands * np.uint64(31) + rows[:, k * BANDS : (k + 1) * BANDS] + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(at, len(sizes)), pa.array(sizes),
                pa.array(mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)).view(np.int64), mask=sizes == 0),
                pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                pa.array([row.tobytes() for row in rows.astype(np.uint8)], pa.binary()),
            ], ["doc_id", "n_shingles", "set_id", "bands", "sketch"])


def spanning_links(size: int, similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the same items as all similar pairs would.

    ``similar(a, b)`` tells for items ``a`` which of ``b`` they are similar to. Items that are reached
    are compared with those not yet reached only, so a group of near copies takes few comparisons.
    """
    links, rest = [], np.arange(size)
    while len(rest):
        front, rest = [int(rest[0])], rest[1:]
        while front and len(rest):
            some, front = np.array(front[:_LEAF]), front[_LEAF:]
            found = similar(some, rest)
            reached = found.any(axis=0)
            links += zip(some[found[:, reached].argmax(axis=0)].tolist(), rest[reached].tolist(), strict=True)
            front += rest[reached].tolist()
            rest = rest[~reached]
    return links


def _groups(table: pa.Table, key: str) -> Iterator[np.ndarray]:
    """The rows of each group with more than one row."""
    keys = table[key].to_numpy()
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1], [True]]))
    return (order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b - a > 1)


def _as_links(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.Table:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])


def _likely_links(table: pa.Table) -> pa.Table:
    """Links between documents that share a band and half of their sketches."""
    ids, rows = table["id"].to_numpy(), table["sketch"].to_pylist()
    links = []
    for group in _groups(table, "block"):
        own = np.frombuffer(b"".join(rows[i] for i in group), np.uint8).reshape(-1, _BINS)

        def alike(some: np.ndarray, others: np.ndarray) -> np.ndarray:
            return np.stack([(own[others] == own[i]).sum(axis=1) >= _BINS // 2 for i in some])

        links += [(group[a], group[b]) for a, b in spanning_links(len(group), alike)]
    return _as_links(ids, links)


def _true_links(table: pa.Table, similarity: tuple[int, int]) -> pa.Table:
    """Links that connect the documents of each block whose n-gram sets are similar."""
    ids, rows = table["id"].to_numpy(), table["grams"].to_pylist()
    links = []
    for group in _groups(table, "block"):
        tree = SignatureTree([np.frombuffer(rows[i], np.uint64) for i in group], similarity)
        links += [(group[a], group[b]) for a, b in tree.links()]
    return _as_links(ids, links)


def in_blocks(rows: DataFrame, group: str, limit: int) -> DataFrame:
    """Add a column ``block``: rows of a group share it, or each pair of parts of a group over ``limit`` rows does.

    Every two rows of a group meet in a block, and no block holds more than about twice the limit.
    """
    large = (rows.groupBy(group).count().where(F.col("count") > limit)
             .select(group, F.ceil(F.col("count") / limit).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("id"), "parts").cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (rows.join(large, group, "left").withColumns({"part": part, "other": other})
            .withColumn("block", F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other")))
            .drop("parts", "part", "other"))


def find_near_duplicates(documents: DataFrame, n: int = 5, similarity: tuple[int, int] = (75, 100),
                         group_limit: int = 20_000, cluster_limit: int = 4_000) -> DataFrame:
    """Components of documents linked by similar sets of word n-grams.

    Needs columns ``doc_id``, an integer, and ``text``; others are ignored. Texts are compared by
    their lower-cased words. Two documents are linked if their sets' intersection is at least
    ``similarity`` (a fraction, at least 0.75) of their union. Documents with equal sets go on as one.

    Sketches bring together what may be similar; documents that share a band and half of the sketch
    form clusters. Within a cluster a signature tree finds similar sets and compares these exactly. Groups and clusters above their limits are compared in blocks.

    Null texts and those without words have an empty set and are linked with nothing; very short texts
    have one n-gram. Rows that repeat an id need the same text. An empty table gives no rows. Returns
    doc_id, n_shingles and component_id, the smallest id that can be reached, for every row.
    """
    folder = new_run_folder(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    sketched = write_table(texts.mapInArrow(
        lambda batches: _sketched(batches, n),
        "doc_id long, n_shingles long, set_id long, bands array<long>, sketch binary"), f"{folder}/sketches")
    sets = write_table(sketched.where("set_id is not null and doc_id is not null").groupBy("set_id")
                       .agg(F.min("doc_id").alias("id")), f"{folder}/sets")
    # The document with the smallest id stands for all with its set.
    chosen = (sketched.join(sets, (sketched["doc_id"] == sets["id"]) & (sketched["set_id"] == sets["set_id"]))
              .select("id", "bands", "sketch").dropDuplicates(["id"]))
    parts = sets.count() // 10_000 + 1

    postings = chosen.select("id", F.explode("bands").alias("band"))
    common = postings.groupBy("band").count().where("count > 1").select("band")
    met = postings.join(common, "band", "left_semi").join(chosen.select("id", "sketch"), "id")
    likely = (in_blocks(met, "band", group_limit).groupBy(F.pmod("block", F.lit(parts)))
              .applyInArrow(_likely_links, "a long, b long").distinct())
    clusters = write_table(connected_components(likely).select(
        F.col("node").alias("id"), F.col("component").alias("cluster")), f"{folder}/clusters")
    if clusters.count() <= _SENT_ROWS:
        clusters = F.broadcast(clusters)

    def with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_slices(batch.column(1), SPACES, lower=True):
                grams, bounds = ngram_sets(words, n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(bounds) - 1), batch.column(2).slice(at, len(bounds) - 1),
                     pa.array([grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                    ["id", "cluster", "grams"])

    exact = (texts.join(clusters, F.col("doc_id") == F.col("id")).select("id", "text", "cluster")
             .mapInArrow(with_grams, "id long, cluster long, grams binary").dropDuplicates(["id"]))
    links = (in_blocks(exact, "cluster", cluster_limit).groupBy(F.pmod("block", F.lit(parts)))
             .applyInArrow(lambda table: _true_links(table, similarity), "a long, b long"))
    found = connected_components(links)
    members = sets.join(found, F.col("id") == F.col("node"), "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    return (sketched.select("doc_id", "n_shingles", "set_id").join(members, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
