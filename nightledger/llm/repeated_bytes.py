"""Removal of long byte strings that occur more than once, found with suffix arrays.

A suffix array of all texts would not fit one task, so texts are cut into segments that are dealt
out by content. Every string of the wanted length has a smallest hash among its short inner runs;
neighbouring strings mostly share it and form one segment, and equal strings have it in common
wherever they are. So equal strings meet in one array, and a segment whose hash occurs once in
the corpus needs no array at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from nightledger.llm.suffix_arrays import common_prefixes, suffix_array
from nightledger.llm.words import byte_hashes, smallest, text_slices
from nightledger.session import new_run_folder
from nightledger.sources.tables import write_table

#: Segments are named after the smallest hash among their runs of so many bytes.
_INNER = 32
_LONGEST_SEGMENT = 4096
_BYTES_PER_ARRAY = 1 << 18
#: Stands between segments; UTF-8 has no such byte.
_GAP = 0xFF
_SEGMENTS = "row binary, start int, windows int, places int, key long, segment long"
_RUNS = "key long, segment long, offset int, length int"


def _begins(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before in any column."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _returning(inner: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """Hashes that are smallest in two neighbouring places, so a string may repeat within one segment."""
    width = len(inner) - len(lowest) + 1
    edge = np.zeros(width - 1, np.uint64)
    chosen = inner[inner == ~smallest(~np.concatenate([edge, lowest, edge]), width)]
    return np.unique(chosen[1:][chosen[1:] == chosen[:-1]])


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut the strings of ``length`` bytes in each text into stretches with one smallest inner hash."""
    for batch in batches:
        for at, data, bounds in text_slices(batch["text"]):
            hashes = byte_hashes(data)
            last = max(0, len(data) - _INNER + 1)
            inner = hashes(slice(0, last), slice(_INNER, last + _INNER))
            lowest = smallest(inner, length - _INNER + 1)
            owner = np.repeat(np.arange(len(bounds) - 1), np.maximum(0, np.diff(bounds) - length + 1))
            if not len(owner):
                continue
            counts = np.bincount(owner, minlength=len(bounds) - 1)
            start = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
            key = lowest[bounds[owner] + start]
            first = _begins(owner, key, start // _LONGEST_SEGMENT)
            windows = np.diff(np.append(first, len(owner)))
            place = bounds[owner[first]] + start[first]
            places = 1 + np.isin(key[first], _returning(inner, lowest))
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(pa.array(at + owner[first])), pa.array(start[first].astype(np.int32)),
                 pa.array(windows.astype(np.int32)), pa.array(places.astype(np.int32)), pa.array(key[first].view(np.int64)),
                 pa.array(hashes(place, place + windows + length - 1).view(np.int64))],
                ["row", "start", "windows", "places", "key", "segment"])


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments listed with each text."""
    for batch in batches:
        rows = []
        for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
            data = text.as_buffer()
            rows += [(x["part"], x["key"], x["segment"], x["copy"],
                      data.slice(x["start"], x["windows"] + length - 1).to_pybytes()) for x in wanted.as_py()]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.int32(), pa.binary()], strict=True)],
            ["part", "key", "segment", "copy", "data"])


def repeated_starts(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of ``length`` bytes start that do so at any other place of all texts too.

    Returns a flag for each byte of the texts, with one byte between them, and where each text begins there.
    """
    data = np.frombuffer(bytes([_GAP]).join([*texts, b""]), np.uint8)
    order = suffix_array(np.append(data.astype(np.uint16) + 1, 0))
    before, common = common_prefixes(data, order)
    repeated = common >= length
    repeated[before[repeated]] = True
    sizes = np.array([len(text) + 1 for text in texts])
    begins = np.cumsum(sizes) - sizes
    inside = np.zeros(len(data) + 1, np.int8)  # strings that end within their own text
    full = sizes > length
    np.add.at(inside, begins[full], 1)
    np.add.at(inside, (begins + sizes - length)[full], -1)
    return repeated & (np.cumsum(inside[:-1]) > 0), begins


def _runs(rows: pa.Table, length: int) -> pa.Table:
    """The repeated strings of each segment as offsets and lengths of runs, by a suffix array of all segments given."""
    rows = rows.sort_by([("key", "ascending"), ("segment", "ascending"), ("copy", "ascending")])
    rows = rows.take(pa.array(_begins(*(rows[c].to_numpy() for c in ("key", "segment", "copy")))))  # but once for repeated rows
    repeated, begins = repeated_starts(rows["data"].to_pylist(), length)
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    own = np.searchsorted(begins, edges[:, 0], "right") - 1
    first = rows["copy"].to_numpy()[own] == 0
    edges, own = edges[first], own[first]
    return (rows.select(["key", "segment"]).take(pa.array(own))
            .append_column("offset", pa.array((edges[:, 0] - begins[own]).astype(np.int32)))
            .append_column("length", pa.array((edges[:, 1] - edges[:, 0]).astype(np.int32))))


def _single_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every string of ``length`` bytes of the segments, as a hash."""
    for batch in batches:
        for i, data in enumerate(batch["data"]):
            data = np.frombuffer(data.as_buffer(), np.uint8)
            start = np.arange(len(data) - length + 1)
            yield pa.RecordBatch.from_arrays(
                [batch[c].take(pa.array(np.full(len(start), i))) for c in ("key", "segment", "copy")]
                + [pa.array(start.astype(np.int32)), pa.array(byte_hashes(data)(start, start + length).view(np.int64))],
                ["key", "segment", "copy", "offset", "hash"])


def _identity(documents: DataFrame) -> Column:
    """One value for rows with the same id and text, and another one for any other row."""
    return F.coalesce(F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"),
                                             F.lit(b":"), F.col("text")))), F.lit(b""))


def remove_repeated_bytes(documents: DataFrame, length: int = 400, crowded: int = 8 << 20) -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that also starts anywhere else.

    Needs columns ``doc_id`` and ``text``; others are ignored. Texts are compared as UTF-8 bytes, whole and as
    given; no match crosses from one to another, and all places of a repeated string go, the first one too.
    Null texts have no bytes, and texts of fewer than ``length`` bytes stay whole. Rows that repeat an id and
    its text are one document and are treated alike.

    Of equal segments two enter the suffix arrays, which is enough to find them repeated; the others share the
    result. If all different segments with one inner hash have over ``crowded`` bytes, such as a phrase that very
    many documents share, they are not put into one array: their strings are counted by hash, which spreads them
    over all tasks. Returns doc_id, n_bytes, n_removed, n_spans (the runs of removed bytes) and kept, the other bytes.
    """
    folder = new_run_folder(documents.sparkSession, "repeated-bytes")
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.select("doc_id", "text", _identity(texts).alias("row"))
    every = write_table(texts.where(F.length("text") >= length).mapInArrow(
        lambda batches: _segments(batches, length), _SEGMENTS), f"{folder}/segments")
    shared = every.groupBy("key").agg(F.sum("places").alias("places")).where("places > 1").select("key")
    segments = write_table(every.join(shared, "key", "left_semi"), f"{folder}/shared")

    place = F.struct("row", "start")
    distinct = segments.groupBy("key", "segment").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.first("windows").alias("windows"),
        F.max("places").alias("places"))
    taken = F.array_distinct(F.array("first", "last"))
    distinct = distinct.withColumns({"taken": taken, "bytes": F.size(taken) * (F.col("windows") + length)})
    sizes = distinct.groupBy("key").agg(F.sum("bytes").alias("key_bytes"), F.sum(F.greatest("places", F.size("taken"))).alias("places"))
    chosen = write_table(
        distinct.drop("places").join(sizes.where("places > 1"), "key").select(
            "key", "segment", "windows", (F.col("key_bytes") > crowded).alias("crowded"),
            F.posexplode("taken").alias("copy", "place"))
        .select("key", "segment", "windows", "copy", "place.*", "crowded"), f"{folder}/chosen")
    total, any_crowded = chosen.agg(F.coalesce(F.sum(F.col("windows") + length), F.lit(0)), F.max("crowded")).first()

    def cut(rows: DataFrame) -> DataFrame:
        wanted = rows.groupBy("row").agg(F.collect_list(F.struct(
            F.pmod(F.xxhash64("key"), F.lit(total // _BYTES_PER_ARRAY + 1)).alias("part"),
            "key", "segment", "copy", "start", "windows")).alias("wanted"))
        return texts.join(wanted, "row").mapInArrow(
            lambda batches: _cut_out(batches, length), "part long, key long, segment long, copy int, data binary")

    runs = cut(chosen.where("not crowded")).groupBy("part").applyInArrow(lambda rows: _runs(rows, length), _RUNS)
    if any_crowded:
        single = write_table(cut(chosen.where("crowded")).mapInArrow(
            lambda batches: _single_windows(batches, length),
            "key long, segment long, copy int, offset int, hash long").distinct(), f"{folder}/single")
        several = single.groupBy("key", "hash").count().where("count > 1").select("key", "hash")
        runs = runs.union(single.where("copy = 0").join(several, ["key", "hash"], "left_semi")
                          .select("key", "segment", "offset", F.lit(1)))

    spans = (segments.join(runs, ["key", "segment"]).groupBy("row")
             .agg(F.collect_list(F.struct((F.col("start") + F.col("offset")).alias("start"), "length")).alias("spans")))

    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans, strict=True):
            if not found.is_valid:
                out.append({"n_bytes": len(text.as_buffer()), "n_removed": 0, "n_spans": 0, "kept": text.as_py()})
                continue
            data = np.frombuffer(text.as_buffer(), np.uint8)
            start, size = (found.values.field(k).to_numpy() for k in (0, 1))
            change = (np.bincount(start, minlength=len(data) + 1)
                      - np.bincount(start + size + length - 1, minlength=len(data) + 1))
            removed = np.cumsum(change)[:-1] > 0
            out.append({"n_bytes": len(data), "n_removed": int(removed.sum()),
                        "n_spans": int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) > 0)),
                        "kept": data[~removed].tobytes()})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                        ("kept", pa.binary())]))

    cleaned = arrow_udf(without, "n_bytes long, n_removed long, n_spans long, kept binary")("text", "spans")
    return texts.join(spans, "row", "left").select("doc_id", cleaned.alias("cleaned")).select("doc_id", "cleaned.*")
