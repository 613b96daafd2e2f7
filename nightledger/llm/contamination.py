"""Benchmark passages in documents, found by binary search in suffix arrays of the documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from nightledger.llm.words import NOT_ALPHANUMERIC, Words, word_slices
from nightledger.session import new_run_folder
from nightledger.sources.tables import write_table

_LONGEST = [("item", pa.string()), ("start", pa.int32()), ("item_start", pa.int32()), ("length", pa.int32())]
_OVERLAP = ("struct<n_words:bigint,items:array<string>,spans:array<struct<start:int,length:int>>,"
            "longest:array<struct<item:string,start:int,item_start:int,length:int>>>")
#: So many pairs of a found window and an item with it are held at once.
_PAIRS_AT_ONCE = 5_000_000
_PREFIX_BITS = 20


def _as_keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(numbers, ">u4").view(f"S{4 * numbers.shape[1]}")[:, 0]


def _positions(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the half-open ranges, and for each the range that it comes from."""
    counts = stops - starts
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner], owner


@dataclass
class Passages:
    """The suffixes of benchmark items, cut to a window, by which documents are searched.

    ``vocabulary`` holds the sorted hashes of all item words; a word's number is its place there
    plus 1. ``windows`` has one row of word numbers for each different window, filled up with 0
    where an item is shorter, ``lengths`` their length. ``items[first[w]:first[w + 1]]`` are the
    items that contain window ``w``, as places in ``ids``; ``offsets`` tell where each has it first.
    """

    size: int
    ids: list[str | None]
    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(ids: list[str | None], texts: list[str | None], size: int) -> Passages:
        rows, owners, hashes = [], [], []
        for at, words in word_slices(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True):
            hashes.append(words.hash)
            for i in range(len(words.first) - 1):
                own = words.hash[words.of(i)]
                if len(own):
                    own = np.concatenate([own, np.zeros(max(0, size - len(own)), np.uint64)])
                    rows.append(np.lib.stride_tricks.sliding_window_view(own, size))
                    owners.append(np.full(len(rows[-1]), at + i))
        vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
        if not rows:
            return Passages(size, ids, vocabulary, np.zeros((0, size), np.int64), *[np.zeros(0, np.int64)] * 3, np.zeros(1, np.int64))
        rows = np.concatenate(rows)
        numbers = np.where(rows == 0, 0, np.searchsorted(vocabulary, rows) + 1)
        windows, which = np.unique(numbers, axis=0, return_inverse=True)
        offsets = np.concatenate([np.arange(len(own)) for own in owners])
        pairs, earliest = np.unique(np.stack([which.ravel(), np.concatenate(owners)]), axis=1, return_index=True)
        return Passages(size, ids, vocabulary, windows, (windows > 0).sum(axis=1), pairs[1], offsets[earliest],
                        np.searchsorted(pairs[0], np.arange(len(windows) + 1)))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers, 0 for words that no item has."""
        shift = np.uint64(64 - _PREFIX_BITS)
        likely = np.zeros(1 << _PREFIX_BITS, bool)
        likely[self.vocabulary >> shift] = True
        out = np.zeros(len(hashes), np.int64)
        at = np.flatnonzero(likely[hashes >> shift])
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        out[at] = np.where(self.vocabulary[place] == hashes[at], place + 1, 0)
        return out

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Places in a slice of documents where windows begin, and the windows.

        The slice's suffix array holds the suffixes that start with enough item words in a row for
        the shortest window; no search could end at any other. A document's end counts as a word
        that no item has.
        """
        documents = len(words.first) - 1
        numbers = np.zeros(len(words.hash) + documents + self.size, np.int64)
        place = np.arange(len(words.hash)) + np.repeat(np.arange(documents), np.diff(words.first))
        numbers[place] = self.numbers(words.hash)
        misses = np.concatenate([np.flatnonzero(numbers == 0), [len(numbers)]])
        run = misses[np.searchsorted(misses, place)] - place
        start = np.flatnonzero(run >= self.lengths.min())
        suffixes = _as_keys(numbers[place[start][:, None] + np.arange(self.size)])
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        last = np.where(self.windows > 0, self.windows, 0xFFFFFFFF)
        found, window = _positions(np.searchsorted(suffixes, _as_keys(self.windows), "left"),
                                   np.searchsorted(suffixes, _as_keys(last), "right"))
        return start[order[found]], window

    def longest(self, owner: np.ndarray, start: np.ndarray, window: np.ndarray) -> Iterator[tuple[int, ...]]:
        """For each document and item with a common window, the longest run of words whose windows the item has.

        Yields the document, the item, the run's first word, its place in the item and its length. Items
        are taken in ranges, so a passage that very many of them share doesn't fill the memory.
        """
        total = (self.first[window + 1] - self.first[window]).sum()
        keys = np.repeat(np.arange(len(self.windows)), np.diff(self.first)) * (len(self.ids) + 1) + self.items
        limits = np.linspace(0, len(self.ids), min(len(self.ids), total // _PAIRS_AT_ONCE + 1) + 1).astype(np.int64)
        for low, high in zip(limits[:-1], limits[1:], strict=True):
            base = window * (len(self.ids) + 1)
            place, hit = _positions(np.searchsorted(keys, base + low), np.searchsorted(keys, base + high))
            order = np.lexsort((start[hit], self.items[place], owner[hit]))
            place, hit = place[order], hit[order]
            if not len(hit):
                continue
            document, item, at, length = owner[hit], self.items[place], start[hit], self.lengths[window[hit]]
            goes_on = ((document[1:] == document[:-1]) & (item[1:] == item[:-1]) & (at[1:] == at[:-1] + 1)
                       & (length[1:] == self.size))
            begin = np.flatnonzero(np.concatenate([[True], ~goes_on]))
            words = np.diff(np.append(begin, len(at))) - 1 + length[begin]
            best = np.lexsort((at[begin], -words, item[begin], document[begin]))
            pair = np.stack([document[begin][best], item[begin][best]])
            best = best[np.concatenate([[True], (pair[:, 1:] != pair[:, :-1]).any(axis=0)])]
            run = begin[best]
            yield from zip(*(x.tolist() for x in (document[run], item[run], at[run], self.offsets[place[run]], words[best])), strict=True)

    def overlaps(self, texts: pa.Array) -> pa.Array:
        """For each text its number of words, the items with a window in it, the covered runs and the longest matches."""
        out = []
        for _, words in word_slices(texts, NOT_ALPHANUMERIC, lower=True):
            documents = len(words.first) - 1
            longest: list[list[dict]] = [[] for _ in range(documents)]
            spans: list[list[dict]] = [[] for _ in range(documents)]
            if len(self.windows) and len(words.hash):
                start, window = self.search(words)
                owner = np.searchsorted(words.first, start, "right") - 1
                for i, item, at, item_start, length in self.longest(owner, start, window):
                    if self.ids[item] is not None:
                        longest[i].append({"item": self.ids[item], "start": at - int(words.first[i]),
                                           "item_start": item_start, "length": length})
                change = np.bincount(start, minlength=len(words.hash) + 1) - np.bincount(
                    start + self.lengths[window], minlength=len(words.hash) + 1)
                covered = np.cumsum(change) > 0
                # Runs of two documents that touch are two runs.
                edge = np.zeros(len(covered) + 1, bool)
                edge[words.first] = True
                before = np.concatenate([[False], covered[:-1]])
                begin = np.flatnonzero(covered & (~before | edge[:-1]))
                end = np.flatnonzero(before & (~covered | edge[:-1]))
                for i, a, b in zip(np.searchsorted(words.first, begin, "right") - 1, begin, end, strict=True):
                    spans[i].append({"start": a - words.first[i], "length": b - a})
            out += [{"n_words": int(n), "items": sorted({match["item"] for match in x}), "spans": s, "longest": x}
                    for n, x, s in zip(np.diff(words.first), longest, spans, strict=True)]
        return pa.array(out, pa.struct([
            ("n_words", pa.int64()), ("items", pa.list_(pa.string())),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
            ("longest", pa.list_(pa.struct(_LONGEST)))]))


def _blocks(benchmark: DataFrame, size: int, max_bytes: int) -> Iterator[Passages]:
    """The benchmark in parts of about ``max_bytes`` of text; a single empty one for an empty table."""
    ids, texts, held, any_yet = [], [], 0, False
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1] or "")
        if held >= max_bytes:
            yield Passages.of(ids, texts, size)
            ids, texts, held, any_yet = [], [], 0, True
    if ids or not any_yet:
        yield Passages.of(ids, texts, size)


def find_passages(documents: DataFrame, benchmark: DataFrame, size: int = 10, max_bytes: int = 16 << 20) -> DataFrame:
    """Add a column ``overlap`` to the documents: the benchmark passages that they repeat verbatim.

    Texts are compared by their words of lower-cased letters, digits and non-ASCII characters. A
    passage is a window of ``size`` consecutive words of an item, or the whole of a shorter item.
    ``overlap`` holds the document's number of words, the ids of items with a passage in it, sorted,
    and the longest runs of words that passages cover, by first word and length. ``longest`` has the longest match
    with each of these items: its first word in the document and in the item, and its length. Every task sorts the
    suffixes of its documents and looks up all passages in them, so the documents are never moved.

    The benchmark is sent to the tasks in blocks of ``max_bytes``; the documents pass once for each
    and are stored in between. Null and empty texts have no words and no passages. Repeated rows are
    treated alike. Items with a null id mark runs but aren't named. A column that is already called
    ``overlap`` is replaced; all others stay.
    """
    folder, part = None, 0
    documents = documents.drop("overlap")
    columns = documents.columns
    found, merge = None, arrow_udf(merge_spans, "array<struct<start:int,length:int>>")
    for passages in _blocks(benchmark, size, max_bytes):
        if found is not None:
            folder = folder or new_run_folder(documents.sparkSession, "passages")
            found = write_table(found, f"{folder}/{part}")
            part += 1
        find = arrow_udf(passages.overlaps, _OVERLAP)
        if found is None:
            found = documents.withColumn("overlap", find("text"))
        else:
            found = found.withColumn("more", find("text")).select(*columns, F.struct(
                F.col("overlap.n_words").alias("n_words"),
                F.array_sort(F.array_union("overlap.items", "more.items")).alias("items"),
                merge(F.concat("overlap.spans", "more.spans")).alias("spans"),
                F.concat("overlap.longest", "more.longest").alias("longest")).alias("overlap"))
    return found


def merge_spans(spans: pa.Array) -> pa.Array:
    """Unite spans that overlap or touch."""
    out = []
    for row in spans.to_pylist():
        merged: list[dict] = []
        for span in sorted(row, key=lambda x: (x["start"], x["length"])):
            if merged and span["start"] <= merged[-1]["start"] + merged[-1]["length"]:
                merged[-1]["length"] = max(merged[-1]["length"], span["start"] + span["length"] - merged[-1]["start"])
            else:
                merged.append(span)
        out.append(merged)
    return pa.array(out, spans.type)
