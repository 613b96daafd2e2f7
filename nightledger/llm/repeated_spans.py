"""Removal of long passages that occur earlier, by a graph of word windows that is compacted to paths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from nightledger.llm.words import SPACES, mix, run_hashes, smallest, word_slices

#: Windows are dealt out by the smallest hash among their runs of so many words. Neighbouring
#: windows mostly share it, so they travel together as one path.
_INNER = 8
_WINDOWS_AT_ONCE = 1_500_000
_BYTES_PER_PART = 8 << 20
_PATHS = "part int, documents binary, starts binary, lengths binary, edges binary"
_SPANS = "document long, start int, length int"


def _earlier(edges: np.ndarray) -> np.ndarray:
    """For edges in the order of their coordinates, the place of each one's first occurrence."""
    order = np.argsort(edges, kind="stable")
    new = np.concatenate([[True], edges[order][1:] != edges[order][:-1]])[: len(edges)]
    first = np.empty(len(edges), np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(edges) else order
    return first


def _paths(documents: np.ndarray, starts: np.ndarray, parts: np.ndarray | None = None) -> np.ndarray:
    """Where new paths begin: edges that don't continue the one before in the same document (and part)."""
    goes_on = (documents[1:] == documents[:-1]) & (starts[1:] == starts[:-1] + 1)
    if parts is not None:
        goes_on &= parts[1:] == parts[:-1]
    return np.flatnonzero(np.concatenate([[True], ~goes_on])[: len(documents)])


def _repeats(documents: np.ndarray, starts: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort edges by coordinates; returns that order and which of the sorted ones occur earlier.

    Equal coordinates come from repeated rows and don't count as earlier.
    """
    order = np.lexsort((starts, documents))
    first = order[_earlier(edges[order])]
    return order, (documents[first] != documents[order]) | (starts[first] != starts[order])


def _edges(batches: Iterator[pa.RecordBatch], window: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Every window of words as an edge, packed into paths for each part.

    Edges that occur earlier among the same million or more are settled here, so a passage with very many
    copies leaves a task once. They pass on as paths without edges.
    """
    held: list[tuple] = []

    def flush() -> Iterator[pa.RecordBatch]:
        documents, starts, edges, lowest = (np.concatenate(x) for x in zip(*held, strict=True))
        order, repeated = _repeats(documents, starts, edges)
        documents, starts, edges = documents[order], starts[order], edges[order]
        part = (lowest[order] % np.uint64(parts)).astype(np.int32)
        for chosen, settled in ((repeated, True), (~repeated, False)):
            d, s, e, p = documents[chosen], starts[chosen], edges[chosen], part[chosen]
            if not len(d):
                continue
            if settled:
                p = (mix(d.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
            begins = _paths(d, s, p)
            lengths = np.diff(np.append(begins, len(d))).astype(np.int32)
            by_part = np.argsort(p[begins], kind="stable")
            edges_by_part = np.argsort(p, kind="stable")
            cuts = np.unique(p[begins][by_part], return_index=True)
            path_ends = np.append(cuts[1][1:], len(begins))
            edge_ends = np.cumsum(lengths[by_part].astype(np.int64))
            d, s, lengths, e = d[begins][by_part], s[begins][by_part], lengths[by_part], e[edges_by_part]
            rows = []
            for number, a, b in zip(*cuts, path_ends, strict=True):
                inside = slice(edge_ends[a - 1] if a else 0, edge_ends[b - 1])
                rows.append((int(number), d[a:b].tobytes(), s[a:b].tobytes(), lengths[a:b].tobytes(),
                             None if settled else e[inside].tobytes()))
            names = ["part", "documents", "starts", "lengths", "edges"]
            types = [pa.int32(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    size = 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for at, words in word_slices(batch.column(1), SPACES):
            edges = run_hashes(words.hash, window)
            if not len(edges):
                continue
            lowest = smallest(run_hashes(words.hash, _INNER), window - _INNER + 1)
            owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
            whole = np.flatnonzero(owner[: len(edges)] == owner[window - 1 :])
            held.append((ids[at + owner[whole]], (whole - words.first[owner[whole]]).astype(np.int32),
                         edges[whole], lowest[whole]))
            size += len(whole)
            if size >= _WINDOWS_AT_ONCE:
                yield from flush()
                held.clear()
                size = 0
    if size:
        yield from flush()


def _repeated_paths(rows: pa.Table) -> pa.Table:
    """The paths of edges that occur earlier, by document, first window and number of windows."""
    def joined(table: pa.Table, column: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(table[column].to_pylist()), kind)

    settled = rows.filter(rows["edges"].is_null())
    out = [tuple(joined(settled, *x) for x in (("documents", np.int64), ("starts", np.int32), ("lengths", np.int32)))]
    rows = rows.filter(rows["edges"].is_valid())
    lengths = joined(rows, "lengths", np.int32)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    documents = np.repeat(joined(rows, "documents", np.int64), lengths)
    starts = np.repeat(joined(rows, "starts", np.int32), lengths) + within.astype(np.int32)
    order, repeated = _repeats(documents, starts, joined(rows, "edges", np.uint64))
    documents, starts = documents[order][repeated], starts[order][repeated]
    begins = _paths(documents, starts)
    out.append((documents[begins], starts[begins], np.diff(np.append(begins, len(documents))).astype(np.int32)))
    return pa.table([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["document", "start", "length"])


def remove_repeated_spans(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word of a run of ``window`` words that also begins earlier.

    Needs columns ``doc_id``, an integer, and ``text``; others are ignored. Earlier means in a
    document with a smaller id, or before in the same one; all runs are judged on the input. Each
    window of words is an edge of a De Bruijn graph, known by a 64-bit hash. Edges are dealt out by
    a hash of inner words, so equal ones meet; those that occur again are compacted to unbranched
    paths, and a join by document puts its paths together to the spans to remove.

    Null texts have no words; texts of fewer than ``window`` words stay whole. Rows that repeat an id
    and its text are one document and are treated alike; rows with a null id are kept whole and
    aren't compared. Returns doc_id, n_words, n_removed and text, the kept words joined by a space.
    """
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // _BYTES_PER_PART + 1
    named = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    paths = (named.mapInArrow(lambda batches: _edges(batches, window, parts), _PATHS)
             .groupBy("part").applyInArrow(_repeated_paths, _SPANS))
    spans = (paths.groupBy("document").agg(F.collect_set(F.struct("start", "length")).alias("spans")))

    def kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for at, words in word_slices(texts, SPACES):
            raw = words.data.tobytes()
            for i in range(len(words.first) - 1):
                found = spans[at + i].values if spans[at + i].is_valid else None
                own = raw[words.bounds[i] : words.bounds[i + 1]].split()
                removed = 0
                if found is not None:
                    start, length = (found.field(k).to_numpy() for k in (0, 1))
                    change = np.bincount(start, minlength=len(own) + 1) - np.bincount(
                        start + length + window - 1, minlength=len(own) + 1)
                    keep = np.cumsum(change)[:-1] == 0
                    removed = len(own) - int(keep.sum())
                    own = [own[k] for k in np.flatnonzero(keep)]
                out.append({"n_words": len(own) + removed, "n_removed": removed, "text": b" ".join(own).decode()})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))

    cleaned = arrow_udf(kept, "n_words long, n_removed long, text string")("text", "spans")
    return (documents.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("document"), "left")
            .select("doc_id", cleaned.alias("cleaned")).select("doc_id", "cleaned.*"))
