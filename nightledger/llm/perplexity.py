"""Word-pair language model with modified Kneser-Ney smoothing over all words and word pairs of a corpus.

The model is never in one place. Documents are cut into parts of about a million words. Each part
sends its different words and pairs to shards by hash, which add up the counts of all parts and
answer each part with the totals of what it asked for. So memory depends on the size of a part and
of a shard, not on the corpus, and a frequent pair is sent once per part, not once per text.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from nightledger.llm.words import SPACES, Words, run_hashes, word_slices

_PART_WORDS = 1 << 20
_SHARD_WORDS = 1 << 20
#: Rows of the table of sums by word: different words before it, occurrences before another word, those
#: in pairs that count by themselves, its pairs of these seen once, twice and more often, and exactly 3 and 4 times.
_SUMS = 8


def _pack(values: np.ndarray) -> tuple[int, str, bytes]:
    """Compress numbers with their first bytes together, then their second ones and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values), values.dtype.str, pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: tuple[int, str, bytes]) -> np.ndarray:
    size, kind, data = packed
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(size)


def _written(rows: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema) as stream:
        stream.write_table(rows)
    return out.getvalue().to_pybytes()


class Part:
    """Some texts as numbers of their words in ``words``; 0 stands before each text's first word."""

    def __init__(self, words: np.ndarray, numbers: np.ndarray):
        self.words, self.numbers = words, numbers
        at = np.flatnonzero(numbers)
        self.text = np.cumsum(numbers == 0)[at] - 1
        self.pairs, index, self.pair = np.unique(run_hashes(words[numbers], 2)[at - 1], return_index=True, return_inverse=True)
        self.before, self.after = numbers[at[index] - 1], numbers[at[index]]

    def keys(self) -> np.ndarray:
        return np.concatenate([self.words, self.pairs])

    def counts(self, new: np.ndarray) -> np.ndarray:
        """How often each key occurs in those texts that are ``new``."""
        words = np.bincount(self.numbers, new[np.cumsum(self.numbers == 0) - 1], len(self.words))
        return np.concatenate([words, np.bincount(self.pair, new[self.text], len(self.pairs))]).astype(np.int64)[None]

    def known(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each pair occurs, and whether both of its words occur more than once."""
        words, pairs = np.split(totals, [len(self.words)])
        return pairs, (words[self.before] > 1) & (words[self.after] > 1)

    def sums(self, totals: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The sums by word over those pairs that no earlier part has."""
        n, known = self.known(totals)
        new = first[len(self.words) :] > 0
        own = new & known
        by = lambda word, value: np.bincount(word, value, len(self.words)).astype(np.int64)
        return np.stack([by(self.after, new), by(self.before, new * n), by(self.before, own * n),
                         *[by(self.before, own & x) for x in (n == 1, n == 2, n > 2, n == 3, n == 4)]])

    def log_perplexity(self, totals: np.ndarray, sums: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Mean negative log probability of the words of each text; NaN without words."""
        n, known = self.known(totals)
        n1, n2, n3, n4 = np.maximum(1, whole[[3, 4, 6, 7]])
        y = n1 / (n1 + 2 * n2)
        discounts = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.95, 1.9, 2.9])
        following, occurrences, counted = sums[:3]
        backoff = 1 - (counted - discounts @ sums[3:6]) / np.maximum(1, occurrences)
        chance = (known * (n - discounts[np.minimum(n, 3) - 1]) / occurrences[self.before]
                  + backoff[self.before] * following[self.after] / whole[0])
        texts = np.count_nonzero(self.numbers == 0)
        with np.errstate(invalid="ignore"):
            return np.bincount(self.text, -np.log(chance)[self.pair], texts) / np.bincount(self.text, minlength=texts)


def _cut(batches: Iterator[pa.RecordBatch], measures: dict[str, Callable[[Words], np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Put about ``_PART_WORDS`` words of whole texts, and the other columns of their rows, into each part."""
    rows, hashes, size, made = [], [], 0, 0

    def part():
        words, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
        state = pickle.dumps((_written(pa.Table.from_batches(rows)), _pack(words), _pack(numbers.astype(np.int32))))
        name = made * 1_000_003 + TaskContext.get().partitionId()
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size]), pa.array([state], pa.binary())],
                                          ["part", "size", "state"])

    for batch in batches:
        others = batch.drop_columns(["text"])
        for at, words in word_slices(batch["text"], SPACES):
            own = others.slice(at, len(words.first) - 1)
            for name, measure in measures.items():
                own = own.append_column(name, pa.array(measure(words), pa.int64()))
            rows.append(own)
            hashes.append(np.insert(words.hash, words.first[:-1], 0))
            size += len(hashes[-1])
            if size >= _PART_WORDS:
                yield part()
                rows, hashes, size, made = [], [], 0, made + 1
    if rows:
        yield part()


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _add_up(asked: RDD, shards: int, partitions: int) -> RDD:
    """Sum the values of equal keys over all parts and answer each part.

    ``asked`` has a part's name, its different keys and a row of values for each sum. The answer has
    these rows as totals, and one that is 1 where no other part before has the key; ``_in_order``
    brings them into the order of the keys.
    """
    def deal(item):
        name, (keys, values) = item
        shard = _shard_of(keys, shards)
        order = np.argsort(shard, kind="stable")
        ends = np.searchsorted(shard[order], np.arange(shards + 1))
        for k in np.flatnonzero(np.diff(ends)):
            own = order[ends[k] : ends[k + 1]]
            yield int(k), (name, _pack(keys[own]), [_pack(row[own]) for row in values])

    def answer(item):
        shard, parts = item
        parts = sorted(parts, key=lambda part: part[0])
        keys = [_unpack(part[1]) for part in parts]
        _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        rows = [np.bincount(place, np.concatenate([_unpack(part[2][k]) for part in parts])).astype(np.int64)[place]
                for k in range(len(parts[0][2]))]
        rows.append(np.zeros(len(place), np.int64))
        rows[-1][first] = 1
        ends = np.cumsum([0, *map(len, keys)])
        for part, a, b in zip(parts, ends[:-1], ends[1:], strict=True):
            yield part[0], (shard, [_pack(row[a:b]) for row in rows])

    return asked.flatMap(deal).groupByKey(partitions).flatMap(answer).groupByKey(partitions)


def _joined(answers) -> np.ndarray:
    """The rows of all shards' answers to a part, one shard after the other."""
    return np.concatenate([np.stack([_unpack(row) for row in rows]) for _, rows in sorted(answers, key=lambda a: a[0])], 1)


def _in_order(answers, keys: np.ndarray, shards: int) -> np.ndarray:
    rows = _joined(answers)
    out = np.empty_like(rows)
    out[:, np.argsort(_shard_of(keys, shards), kind="stable")] = rows
    return out


def with_log_perplexity(documents: DataFrame, measures: dict[str, Callable[[Words], np.ndarray]] | None = None) -> DataFrame:
    """Replace the column ``text`` by ``text_key``, its hash, and ``log_perplexity`` under a model of all texts.

    Every word and every word pair counts, however rare, but copies of a text count once, so they
    don't look easy to predict. Words that occur once in the corpus say
    nothing about the word after them, and are as likely as their single occurrence makes them.
    Null and empty texts add nothing and get null. ``measures`` are further columns, whole numbers
    computed from the words of each text in the same pass.
    """
    measures = measures or {}
    binary = documents.withColumns({"text": F.col("text").cast("binary"), "text_key": F.xxhash64("text")})
    schema = StructType([f for f in binary.schema if f.name != "text"] + [StructField(name, LongType()) for name in measures]
                        + [StructField("log_perplexity", DoubleType())])
    cut = binary.mapInArrow(lambda batches: _cut(batches, measures), "part long, size long, state binary").rdd
    partitions = 4 * max(1, cut.getNumPartitions())
    states = cut.map(lambda row: (row[0], (row[1], bytes(row[2])))).partitionBy(partitions)
    shards = 1 + states.map(lambda item: item[1][0]).sum() // _SHARD_WORDS

    def rows_in(data: bytes) -> pa.Table:
        return pa.ipc.open_stream(data).read_all()

    def load(state) -> Part:
        return Part(*map(_unpack, pickle.loads(state[1])[1:]))

    def texts(state) -> tuple[np.ndarray, np.ndarray]:
        """The different texts of a part, and the first row of each."""
        return np.unique(rows_in(pickle.loads(state[1])[0])["text_key"].to_numpy().view(np.uint64), return_index=True)

    def ask(value):
        part, (keys, rows) = load(value[0]), texts(value[0])
        new = np.zeros(np.count_nonzero(part.numbers == 0), bool)
        new[rows] = _in_order(value[1], keys, shards)[0]
        return part.keys(), part.counts(new)

    def ask_sums(value):
        part = load(value[0])
        return part.words, part.sums(*_in_order(value[1], part.keys(), shards))

    owners = _add_up(states.mapValues(lambda state: (texts(state)[0], [])), shards, partitions)
    totals = _add_up(states.join(owners, partitions).mapValues(ask), shards, partitions)
    sums = _add_up(states.join(totals, partitions).mapValues(ask_sums), shards, partitions)
    whole = sums.map(lambda item: (lambda rows: rows[:-1] @ rows[-1])(_joined(item[1]))).fold(
        np.zeros(_SUMS, np.int64), lambda a, b: a + b)

    def score(item):
        (state, counted), summed = item[1]
        part = load(state)
        values = part.log_perplexity(_in_order(counted, part.keys(), shards)[0],
                                     _in_order(summed, part.words, shards)[:-1], whole)
        rows = rows_in(pickle.loads(state[1])[0]).append_column("log_perplexity", pa.array(values, mask=np.isnan(values)))
        return (_written(rows.combine_chunks()),)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch.column(0):
                yield from rows_in(rows.as_py()).to_batches(10_000)

    scored = states.join(totals, partitions).join(sums, partitions).map(score)
    return documents.sparkSession.createDataFrame(scored, "rows binary").mapInArrow(rows_of, schema)
