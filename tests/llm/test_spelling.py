"""Spelling variants against brute force over small invented texts."""

from __future__ import annotations

import collections
import random
import re
import zlib

import pytest

from nightledger.llm.spelling import group_spellings, near_words


def invented_words() -> list[str]:
    """Made-up words with many near ones, doubled letters, accents and very different lengths."""
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randrange(2, 9))) for _ in range(400)}
    return sorted(words | {"a" * k for k in range(2, 12)} | {"x" * 3000, "x" * 3001} | {"stem" + w for w in words})


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("crowded", [50_000, 20])
def test_all_pairs_one_edit_apart(spark, crowded):
    words = invented_words()
    vocabulary = spark.createDataFrame([(word, k) for k, word in enumerate(words)], "word string, n long")
    found = [tuple(row) for row in near_words(vocabulary, crowded).collect()]
    assert sorted(found) == sorted((a, b, k) for a in words for k, b in enumerate(words) if near(a, b))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    counts = collections.Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    close = {a: [b for b in counts if near(a, b)] for a in counts}
    best = {a: min(close[a], key=lambda b: (-counts[b], b), default=None) for a in counts}
    form = {a: b if b and counts[b] >= 2 * counts[a] else None for a, b in best.items()}
    out = {}
    for a in counts:
        root = a
        while form[root]:
            root = form[root]
        out[a] = (form[a], root, counts[a], len(close[a]), counts.get(form[a]))
    return out


def test_forms_and_roots(spark):
    rng = random.Random(8)
    chain = ["kettles" + "s" * k for k in range(5)]
    words = ["".join(rng.choices("ABabÉé", k=rng.randrange(1, 8))) for _ in range(150)]
    texts = [None, "", " -- ", *[" ".join(rng.choices(words, k=120)) + ", 1" for _ in range(200)]]
    texts += [" ".join([word] * 3 * 2**k) for k, word in enumerate(chain)]
    rows = [(i, text, "x", "x") for i, text in enumerate(texts)]
    found = group_spellings(spark.createDataFrame(rows, "doc_id long, text string, word string, n string"))
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == expected(texts)
    assert group_spellings(spark.createDataFrame(rows[:3], "doc_id long, text string, word string, n string")).count() == 0
