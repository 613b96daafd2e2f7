"""Quality rules on whole texts: repetition counts and language-wise perplexity bands."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.perplexity import with_log_perplexity
from nightledger.llm.words import SPACES, Words, run_hashes
from nightledger.session import new_run_folder
from nightledger.sources.tables import write_table

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Bytes that begin a character: all but UTF-8 continuation bytes.
_BEGINS = (np.arange(256) & 0xC0) != 0x80
REPEAT_WINDOW = 8


def repeated_lines(data: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeated_words(words: Words) -> np.ndarray:
    """For each text the number of words in windows that it holds twice or more."""
    documents = len(words.first) - 1
    owner = np.repeat(np.arange(documents), np.diff(words.first))
    windows = run_hashes(words.hash, REPEAT_WINDOW)
    start = np.flatnonzero(owner[: len(windows)] == owner[len(owner) - len(windows) :])
    # The text's number is mixed in, so that only windows of one text are equal.
    keys = windows[start] ^ (owner[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = start[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(start) else start
    change = np.bincount(twice, minlength=len(owner) + 1) - np.bincount(twice + REPEAT_WINDOW, minlength=len(owner) + 1)
    return np.bincount(owner, np.cumsum(change)[:-1] > 0, documents)


def _total(words: Words, flags: np.ndarray) -> np.ndarray:
    """For each text the number of its bytes that are flagged."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[words.bounds[1:]] - sums[words.bounds[:-1]]


def _repeated_lines(words: Words) -> list[int]:
    raw = words.data.tobytes()
    return [repeated_lines(raw[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]


_MEASURES = {
    "n_words": lambda words: np.diff(words.first),
    "word_chars": lambda words: _total(words, _BEGINS[words.data] & ~SPACES[words.data]),
    "n_symbols": lambda words: _total(words, _SYMBOLS[words.data]),
    "n_dup_lines": _repeated_lines,
    "n_repeat_words": repeated_words,
}


def apply_rules(documents: DataFrame, min_words: int = 20, max_repeated: float = 0.3,
                below: float = 3.0, above: float = 3.0) -> DataFrame:
    """Judge documents by length, repetition and how usual their wording is for their language.

    Needs columns ``doc_id``, ``text`` and ``lang``; others are ignored. The base rules reject texts
    of fewer than ``min_words`` words and those with over ``max_repeated`` of their words in repeated
    windows. Others must have a log perplexity inside their language's band, which reaches from the
    median down by ``below`` times the distance to the 10th percentile and up by ``above`` times that
    to the 90th, all taken over the different texts of the language that pass the base rules, so that
    copies don't widen it. Rows with a null language have a band of their own. Null and empty texts
    count 0 of everything and fail; repeated rows are judged alike.
    Returns doc_id, the measures, log_perplexity, base_failed and kept.
    """
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    measured = write_table(
        with_log_perplexity(documents.select("doc_id", "lang", "text"), _MEASURES).withColumn("base_failed", failed), f"{new_run_folder(documents.sparkSession, 'rules')}/measured")
    tenths = F.percentile_approx("log_perplexity", [0.1, 0.5, 0.9], 1000)
    bands = (measured.where(~F.col("base_failed")).dropDuplicates(["lang", "text_key"])
             .groupBy(F.col("lang").alias("band_lang")).agg(tenths.alias("at"))
             .select("band_lang", (F.col("at")[1] - below * (F.col("at")[1] - F.col("at")[0])).alias("low"),
                     (F.col("at")[1] + above * (F.col("at")[2] - F.col("at")[1])).alias("high")))
    usual = F.col("log_perplexity").between(F.col("low"), F.col("high"))
    return (measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select("doc_id", *_MEASURES, "log_perplexity", "base_failed",
                    (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept")))
