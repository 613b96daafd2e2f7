"""Suffix arrays and the removal of repeated byte strings against brute force, on small invented texts."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from nightledger.llm.repeated_bytes import remove_repeated_bytes
from nightledger.llm.suffix_arrays import common_prefixes, suffix_array

LENGTH = 60


def test_suffixes_and_common_prefixes():
    rng = random.Random(2)
    for k in range(400):
        data = bytes(rng.choice(b"abz"[: 1 + k % 3]) for _ in range(rng.randrange(60)))
        data = data[:4] * 12 if k % 7 == 0 else data
        order = suffix_array(np.append(np.frombuffer(data, np.uint8), 0), short=k % 2 * 100)
        assert order.tolist() == sorted(range(len(data) + 1), key=lambda i: data[i:])
        if not data:
            continue
        before, common = common_prefixes(np.frombuffer(data, np.uint8), order)
        assert before[order[1:]].tolist() == order[:-1].tolist()
        for i, j, n in zip(range(len(data)), before.tolist(), common.tolist(), strict=True):
            assert data[i : i + n] == data[j : j + n] and data[i + n : i + n + 1] != data[j + n : j + n + 1] or j + n == len(data)


def invented_texts() -> list[str | None]:
    """Made-up texts: copies, near copies, a passage with changing surroundings, runs of one letter, and odd ones."""
    rng = random.Random(7)
    text = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    base, passage = text(700), text(90)
    texts = [None, "", "short", "a" * 59, "b" * 60, "c" * 61, "d" * 9000, "xyz" * 300, text(30_000), base, base]
    texts += [base[:k] + "#" + base[k + 1 :] for k in range(50, 650, 60)]
    texts += [text(rng.randrange(80)) + passage + text(rng.randrange(80)) for _ in range(30)]
    return [*texts, passage[:60], "d" * 70 + passage[5:]]


def expected(texts: list[str | None]) -> list[tuple]:
    data = [(text or "").encode() for text in texts]
    seen = collections.Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        hit = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                hit[i : i + LENGTH] = b"\1" * LENGTH
        spans = sum(1 for i in range(len(d)) if hit[i] and not (i and hit[i - 1]))
        out.append((len(d), sum(hit), spans, bytes(b for b, h in zip(d, hit, strict=True) if not h)))
    return out


@pytest.mark.parametrize("crowded", [8 << 20, 2000], ids=["arrays", "crowded phrases"])
def test_repeated_strings_go_everywhere(spark, crowded):
    texts = invented_texts()
    rows = [(i, text, "x", "x") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row string, key string").repartition(3)
    found = {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept))
             for row in remove_repeated_bytes(documents, LENGTH, crowded).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)


def test_rows_without_id_and_repeated_rows(spark):
    once, shared = ("".join(random.Random(k).choices("abcdef", k=100)) for k in (1, 2))
    rows = [(1, once), (1, once), (None, shared), (2, shared + "."), (3, None), (None, "short")]
    found = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), LENGTH).collect()
    assert sorted((str(row.doc_id), row.n_bytes, row.n_removed) for row in found) == [
        ("1", 100, 0), ("1", 100, 0), ("2", 101, 100), ("3", 0, 0), ("None", 5, 0), ("None", 100, 100)]
