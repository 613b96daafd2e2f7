"""Grouping of spelling variants: words that differ by one inserted, deleted or replaced character.

The vocabulary is held as minimised acceptors. Composing such an acceptor with a transducer that makes
one edit, and with the acceptor again, accepts exactly the pairs that are one edit apart. Two such words
share their first or their last half, so each half is an initial state of its own, which tasks share out.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.words import mix
from nightledger.session import new_run_folder
from nightledger.sources.tables import write_table

#: Basic Latin letters and the letters, with two signs, of the Latin-1 supplement.
RUN = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ROWS_PER_PART = 50_000
_CHARACTERS = 0x110000


class Acceptor:
    """The minimised acceptor of sorted words with an initial state for each group of them.

    Words end with the character 0. ``first`` and ``last`` bound each state's arcs, sorted by character;
    ``skip`` tells how many words a state accepts before those of an arc, so the sum along a path is the
    word's number.
    """

    def __init__(self, groups: np.ndarray, letters: np.ndarray):
        rows, width = letters.shape
        new = np.ones(rows, bool)
        new[1:] = groups[1:] != groups[:-1]
        begins, made = [np.flatnonzero(new)], rows
        for k in range(width):  # nodes of the tree of all beginnings, by their first word
            new[1:] |= letters[1:, k] != letters[:-1, k]
            begins.append(np.flatnonzero(new & ((letters[:, k - 1] > 0) if k else True)))
        # A state is known by a hash of all it accepts, so equal ends of words fall together.
        hashes, arcs = [np.ones(len(begins[-1]), np.uint64)], []
        for k in range(width - 1, -1, -1):
            parents, children = begins[k], begins[k + 1]
            open_ = np.flatnonzero(letters[parents, k - 1] > 0) if k else np.arange(len(parents))
            parent = open_[np.searchsorted(parents[open_], children, "right") - 1]
            value = mix(mix(hashes[-1]) + letters[children, k].astype(np.uint64))
            own = np.ones(len(parents), np.uint64)
            own[open_] = mix(np.add.reduceat(value, np.searchsorted(children, parents[open_])))
            arcs.append((k, parent, letters[children, k], children - parents[parent]))
            hashes.append(own)
        hashes.reverse()
        offsets = np.cumsum([0, *map(len, hashes)])
        _, shown, state = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        is_shown = np.zeros(offsets[-1], bool)
        is_shown[shown] = True
        found = []
        for k, parent, letter, skip in arcs:
            chosen = is_shown[offsets[k] + parent]
            child = offsets[k + 1] + np.arange(len(parent))
            found.append((state[offsets[k] + parent][chosen], letter[chosen], state[child][chosen], skip[chosen]))
        source, self.letter, self.target, self.skip = (np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))
        order = np.lexsort((self.letter, source))
        self.letter, self.target, self.skip = self.letter[order], self.target[order], self.skip[order]
        self.keys = source[order] * _CHARACTERS + self.letter
        self.first = np.searchsorted(source[order], np.arange(len(shown)))
        self.last = np.searchsorted(source[order], np.arange(len(shown)), "right")
        self.initial, self.words = state[: len(begins[0])], begins[0]


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from each first up to its last, with the place it belongs to."""
    sizes = last - first
    at = np.repeat(np.arange(len(sizes)), sizes)
    return at, np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)


def one_edit_pairs(groups: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Numbers of sorted words in one group that are one edit apart, by composing their acceptor with an edit."""
    a = Acceptor(groups, letters)
    same, number = a.initial, a.words  # both words have read the same
    p, q, i, j = (np.zeros(0, np.int64),) * 4  # an edit lies behind them
    out = []
    for _ in range(letters.shape[1] + 1):
        at, arc = _spread(a.first[p], a.last[p])
        wanted = q[at] * _CHARACTERS + a.letter[arc]
        other = np.minimum(np.searchsorted(a.keys, wanted), len(a.keys) - 1)
        both = a.keys[other] == wanted
        at, arc, other = at[both], arc[both], other[both]
        i, j = i[at] + a.skip[arc], j[at] + a.skip[other]
        ended = a.letter[arc] == 0
        out.append(np.column_stack([i[ended], j[ended]]))
        p, q, i, j = (x[~ended] for x in (a.target[arc], a.target[other], i, j))

        at, arc = _spread(a.first[same], a.last[same])
        at, arc = at[a.letter[arc] > 0], arc[a.letter[arc] > 0]
        pair, other = _spread(arc + 1, a.last[same[at]])  # one letter replaced
        p = np.concatenate([p, a.target[arc[pair]], same[at]])
        q = np.concatenate([q, a.target[other], a.target[arc]])  # and one inserted
        i = np.concatenate([i, number[at[pair]] + a.skip[arc[pair]], number[at]])
        j = np.concatenate([j, number[at[pair]] + a.skip[other], number[at] + a.skip[arc]])
        same, number = a.target[arc], number[at] + a.skip[arc]
    return np.unique(np.concatenate(out), axis=0)


def _near(rows: pa.Table) -> pa.Table:
    """Words one edit apart among those with the same key, in both directions."""
    found = []
    for size in rows["size"].unique().to_pylist():  # words of about one length at a time
        own = rows.filter(pa.compute.equal(rows["size"], size)).sort_by([("key", "ascending"), ("rest", "ascending")])
        rest = own["rest"].to_numpy().astype("U")
        letters = np.zeros((len(rest), rest.itemsize // 4 + 1), np.uint32)
        letters[:, :-1] = rest.view(np.uint32).reshape(len(rest), -1)
        pairs = one_edit_pairs(own["key"].to_numpy(), letters)
        a, b = (own.take(pa.array(np.concatenate([pairs[:, k], pairs[:, 1 - k]]))) for k in (0, 1))
        found.append(pa.table([a["word"], b["word"], b["n"]], ["word", "near", "near_n"]))
    return pa.concat_tables(found)


def count_words(documents: DataFrame, altered_share: int = 97) -> DataFrame:
    """How often each word occurs, after deleting one character of a fixed share of each document's words.

    Words are runs of letters with A-Z in lower case. Of every ``altered_share`` words of a document, about one loses a
    character, chosen by the checksum of the id and the word, which stands in for real typing errors.
    """
    run = F.explode(F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(RUN), F.lit(0)))
    runs = documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), run.alias("run"))
    h = F.crc32(F.concat("id", F.lit(":"), "run").cast("binary"))
    at = (F.col("h") % F.length("run")).cast("int")
    word = F.when(F.col("h") % altered_share == 0, F.concat(
        F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))).otherwise(F.col("run"))
    return runs.withColumn("h", h).select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _without_each(word: Column) -> Column:
    """The word and all that deleting one character makes of it."""
    return F.array_distinct(F.concat(F.array(word), F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))))


def near_words(vocabulary: DataFrame, crowded: int = _ROWS_PER_PART) -> DataFrame:
    """All pairs of words that are one edit apart, in both directions, as word, near and near_n.

    ``vocabulary`` has each ``word`` once, of at least two characters, and its count ``n``. Words that share a half
    with more than ``crowded`` others meet by what is left after deleting a character instead, which never brings many together.
    """
    length, halves = F.length("word"), []
    for half in (F.floor(length / 2), F.floor((length - 1) / 2)):  # of itself and of a shorter neighbour
        half = half.cast("int")
        for turned, word in ((0, F.col("word")), (1, F.reverse("word"))):
            halves.append(F.struct(half.alias("size"), F.xxhash64(F.lit(turned), F.substring(word, F.lit(1), half)).alias("key"),
                                   F.substring(word, half + 1, length).alias("rest")))
    keyed = vocabulary.select("word", "n", F.explode(F.array_distinct(F.array(*halves))).alias("half")).select("word", "n", "half.*")
    large = keyed.groupBy("size", "key").count().where(F.col("count") > crowded).drop("count").withColumn("large", F.lit(True))
    keyed = keyed.join(large, ["size", "key"], "left")
    others = (keyed.where("large").select("word", "n").distinct()
              .select("word", "n", F.explode(_without_each(F.col("word"))).alias("left"))
              .select(F.length("left").alias("size"), F.xxhash64("left").alias("key"), "word", "n", F.col("word").alias("rest")))
    keyed = keyed.where("large is null").drop("large").unionByName(others)
    parts = vocabulary.count() * 4 // _ROWS_PER_PART + 1
    return (keyed.groupBy(F.pmod(F.xxhash64("size", "key"), F.lit(parts)))
            .applyInArrow(_near, "word string, near string, near_n long").distinct())


def group_spellings(documents: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """The usual form of each word: the most frequent one that is one edit away.

    Needs columns ``doc_id`` and ``text``; others are ignored. Words come from ``count_words``; those of at least
    ``min_length`` characters and ``min_count`` occurrences count. A word's form is its most frequent near word (of
    equally frequent ones, the first in code-point order), if it is at least ``times`` as frequent, which is at least
    twice. Null and empty texts have no words, repeated rows count each, and a table without words gives no rows.

    Returns word, form (else null), root (where following forms ends; the word itself without a form), n, n_near (its near
    words) and form_n.
    """
    folder = new_run_folder(documents.sparkSession, "spellings")
    vocabulary = write_table(count_words(documents).where((F.length("word") >= min_length) & (F.col("n") >= min_count)),
                             f"{folder}/vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    likely = -F.col("best.minus") >= times * F.col("n")
    words = write_table(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.minus")).alias("form_n")), f"{folder}/words")

    # Counts at least double from form to form, which bounds the steps; each round doubles those taken.
    steps = log2(max(1, (words.agg(F.max("n")).first()[0] or 1) / min_count)) + 1
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    for k in range(ceil(log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = write_table(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                            f"{folder}/roots-{k}")
    return (words.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
