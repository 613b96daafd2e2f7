"""Text operators against brute-force versions and round trips, on small invented rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nightledger.llm import quality, toxicity
from nightledger.llm import contamination
from nightledger.llm.contamination import find_passages
from nightledger.llm.mixing import mix_sources, piece_of, source_sizes
from nightledger.llm.near_duplicates import find_near_duplicates
from nightledger.llm.perplexity import with_log_perplexity
from nightledger.llm.repeated_spans import remove_repeated_spans
from nightledger.llm.sharding import shard_documents
from nightledger.llm.signature_tree import SignatureTree
from nightledger.llm.text_rules import apply_rules
from nightledger.llm.urls import HostWords, filter_urls
from nightledger.llm.warc import assemble_captures, page_id, read_warc, write_warc
from nightledger.llm.words import word_slices
from nightledger.session import new_run_folder

# Columns that the operators use inside or return: input may have them too.
SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string, overlap string, key string"


def invented_texts() -> list[str | None]:
    """Made-up documents: copies, near copies, shared passages, very long, very short and odd ones."""
    rng = random.Random(4)
    words = lambda n: [rng.choice("abcdefgh") + rng.choice("xyzé") + str(rng.randrange(60)) for _ in range(n)]
    base, passage = words(120), words(45)
    texts = [None, "", " \t\n", "one", "One", "one two", "same " * 400, " ".join(words(9000))]
    texts += [" ".join(base)] * 3
    for k in range(12):
        near = list(base)
        for _ in range(k // 2):
            near[rng.randrange(len(near))] = "edit"
        texts.append(" ".join(near))
    for _ in range(8):
        texts.append(" ".join(words(rng.randrange(30, 90)) + passage + words(20)))
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, [None, "en", "de"][i % 3], [None, "b", "a", "b"][i % 4], "x", "x", "x", "x")
            for i, text in enumerate(invented_texts())]
    return spark.createDataFrame(rows + rows[9:10], SCHEMA).repartition(3).cache()


def test_words_are_those_of_bytes_split():
    texts = invented_texts() + ["a", "b c", "\x0b\x1fé"]
    seen = {}
    for at, words in word_slices(pa.array(texts)):
        for i in range(len(words.first) - 1):
            own = [words.data[a:b].tobytes() for a, b in zip(words.start[words.of(i)], words.end[words.of(i)])]
            assert own == (texts[at + i] or "").encode().split()
            for word, number in zip(own, words.hash[words.of(i)]):
                assert seen.setdefault(word, number) == number
    assert len(set(seen.values())) == len(seen)


def test_shards_are_even_and_slots_gapless(spark, documents):
    rows = shard_documents(documents, 4, rows_per_range=5).collect()
    assert len(rows) == documents.count()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    assert shard_documents(documents.limit(0), 4).count() == 0


def test_mix_reaches_targets(spark, documents):
    rows = mix_sources(documents).collect()
    assert len(rows) == documents.count() and rows and sorted(rows) == sorted(mix_sources(documents).collect())
    by = collections.defaultdict(list)
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        by[row.source_size, row.target].append(row)
    assert sum(target for _, target in by) == pytest.approx(sum(r.size for r in rows))
    for (_, target), own in by.items():
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)
    assert mix_sources(documents.limit(0)).count() == 0


def test_mix_targets_like_pouring(spark, documents):
    """Pour the mix into the sources little by little, by weight, until each is full."""
    rows = mix_sources(documents, weights=(1, 2, 9), max_epochs=2).collect()
    sizes = collections.Counter()
    for row in documents.collect():
        sizes[row.source] += len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
    names = sorted(sizes, key=lambda name: (name is None, name))
    left, targets = float(sum(sizes.values())), dict.fromkeys(names, 0.0)
    weights = {name: (1, 2, 9)[k % 3] for k, name in enumerate(names)}
    while left > 1e-6:
        open_ = [name for name in names if targets[name] < 2 * sizes[name] - 1e-9]
        share = min(left / sum(weights[n] for n in open_), *((2 * sizes[n] - targets[n]) / weights[n] for n in open_))
        for name in open_:
            targets[name] += share * weights[name]
            left -= share * weights[name]
    found = sorted({(row.source_size, round(row.target, 3)) for row in rows})
    assert found == sorted((sizes[name], round(targets[name], 3)) for name in names)


@pytest.mark.parametrize("weight", ["0.05", "1.0", "0.05 + 0.95 * (id % 7) / 6"])
def test_pieces_of_a_source_are_alike(spark, weight):
    rows = spark.range(40_000).select(F.lit("code").alias("source"), F.lit(3).alias("size"), F.expr(weight).alias("weight"), "id")
    key = -F.log((F.pmod(F.xxhash64("id"), F.lit(1 << 52)) + 0.5) / (1 << 52)) / F.col("weight")
    pieces = (rows.join(source_sizes(rows), "source").groupBy(piece_of(key, 2_000).alias("piece"))
              .agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).orderBy("piece").collect())
    assert len(pieces) == 20 and max(piece.n for piece in pieces) < 2 * 2_000
    assert all(a.high <= b.low for a, b in zip(pieces[:-1], pieces[1:], strict=True))


@pytest.mark.parametrize("similarity", [(75, 100), (9, 10)])
def test_signature_tree_links_what_is_similar(similarity):
    rng = np.random.default_rng(6)
    frame = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    sets = []
    for k in range(500):  # a third shares a frame, others are near copies of one another or alone
        own = rng.integers(0, 1 << 63, rng.integers(1, 120), dtype=np.uint64)
        near = sets[-1][rng.random(len(sets[-1])) < 0.95] if k % 3 == 1 else own[:0]
        sets.append(np.unique(np.concatenate([own[: 5 if k % 3 == 1 else None], near, frame if k % 3 == 0 else own[:0]])))
    group = list(range(len(sets)))
    for a, b in [(a, b) for a in range(len(sets)) for b in range(a)]:
        overlap = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        if similarity[1] * overlap >= similarity[0] * (len(sets[a]) + len(sets[b]) - overlap):
            group = [group[a] if g == group[b] else g for g in group]
    found = list(range(len(sets)))
    links = SignatureTree(sets, similarity).links()
    for a, b in links:
        assert found[a] != found[b] and group[a] == group[b]
        found = [found[a] if g == found[b] else g for g in found]
    assert len(set(found)) == len(set(group)) < len(sets)


@pytest.mark.parametrize("max_bytes", [1 << 20, 1])
def test_passages_like_brute_force(spark, documents, max_bytes):
    texts = invented_texts()
    items = [("a", " ".join(texts[-1].split()[30:70])), ("b", "ONE, two!"), ("c", None), (None, texts[9][:80]), ("d", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda text: "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    windows = collections.defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9)):
            windows[tuple(words[k : k + 10])].add(item)
    windows.pop((), None)
    for row in find_passages(documents, benchmark, max_bytes=max_bytes).select("doc_id", "overlap").collect():
        words, hit, found = split(texts[row.doc_id]), set(), set()
        for k in range(len(words)):
            for n in {len(w) for w in windows}:
                if tuple(words[k : k + n]) in windows and k + n <= len(words):
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(words[k : k + n])]
        assert row.overlap.n_words == len(words)
        assert {i for s in row.overlap.spans for i in range(s.start, s.start + s.length)} == hit
        assert row.overlap.items == sorted(found - {None})


@pytest.mark.parametrize("pairs_at_once", [5_000_000, 3])
def test_longest_match_of_each_item(spark, monkeypatch, pairs_at_once):
    # The document has 14 words of item a and right after them 12 of item b, then 11 of a again.
    monkeypatch.setattr(contamination, "_PAIRS_AT_ONCE", pairs_at_once)
    a, b = [f"a{k}" for k in range(30)], [f"b{k}" for k in range(20)]
    text = " ".join(["start", *a[5:19], *b[2:14], "middle", *a[:11]])
    benchmark = spark.createDataFrame([("a", " ".join(a)), ("b", " ".join(b)), ("c", "middle"), ("d", "end")], "item_id string, text string")
    found = contamination.find_passages(spark.createDataFrame([(1, text), (2, "clean")], "doc_id long, text string"), benchmark)
    matches = {row.doc_id: [tuple(x) for x in row.overlap.longest] for row in found.collect()}
    assert matches == {1: [("a", 1, 5, 14), ("b", 15, 2, 12), ("c", 27, 0, 1)], 2: []}


def test_repeated_spans_like_brute_force(spark, documents):
    texts, seen, expected = invented_texts(), set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        removed = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            removed |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(removed), " ".join(w for k, w in enumerate(words) if k not in removed))
    rows = remove_repeated_spans(documents).collect()
    assert len(rows) == documents.count()
    assert all(tuple(row[1:]) == expected[row.doc_id] for row in rows)


@pytest.mark.parametrize("limits", [{}, {"group_limit": 3, "cluster_limit": 4}])
def test_near_duplicates_like_brute_force(spark, documents, limits):
    sets, component = [], {}
    for text in invented_texts():
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} - {()})
    for i in range(len(sets)):
        component[i] = i
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = {k: new if c == old else c for k, c in component.items()}
    rows = find_near_duplicates(documents, **limits).collect()
    assert len(rows) == documents.count()
    assert all((row.n_shingles, row.component_id) == (len(sets[row.doc_id]), component[row.doc_id]) for row in rows)


def test_archives_give_back_what_was_written(spark):
    # Invented pages; one payload holds what looks like the beginning of a record.
    shared = "<p>same</p>" * 200
    html = [shared, "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n", None, "", shared, "é" * 700, shared, "x"]
    pages = spark.createDataFrame([(i, None if i == 5 else f"http://h.example/\n{i}", h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, payload string")
    path = new_run_folder(spark, "archive")
    write_warc(pages, path, "2024-01-01T00:00:00Z")
    rows = assemble_captures(read_warc(spark, path)).withColumns(
        {"id": page_id(F.col("metadata")), "to": page_id(F.col("original.metadata"))}).collect()
    assert sorted(row.id for row in rows) == list(range(len(html)))
    for row in rows:
        data = (html[row.id] or "").encode()
        assert bytes(row.payload) == data and row.payload_digest == hashlib.sha1(data).hexdigest()
        assert (row.record_type, row.to) == (("revisit", 6) if row.id in (0, 4) else ("response", None))


def test_urls(spark):
    assert HostWords({"free": -2.0, "bets": -2.0, "be": -3.0}, 100).split("freebets") == ["free", "bets"]
    urls = ["http://A.org/x", "https://b.example.org/es/1", "nothing", None, "http://freebets.com/", "http://news.com/a", "http://free-bets.com/"]
    pages = spark.createDataFrame(list(enumerate(urls + ["http://news.com/b"] * 20)), "page_id long, url string")
    rows = {r.page_id: r for r in filter_urls(pages, {"org/": "allow", "example.org/es/": "block"}).collect()}
    assert [rows[i].rule for i in range(4)] == ["org/", "example.org/es/", None, None]
    assert [rows[i].verdict for i in range(7)] == ["allow", "block", "allow", "allow", "block", "allow", "block"]
    assert (rows[0].host, rows[0].path, rows[3].host) == ("a.org", "/x", "")


def test_rare_url_words_count_among_many(spark):
    # Made-up urls: "jackpot" is rare and nearly always with an unwanted word, beside 400,000 words of other urls.
    urls = ["http://casino-jackpot.com/"] * 3 + ["http://jackpot.com/"]
    few = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    many = spark.range(10, 100_010).select(F.col("id").alias("page_id"), F.lit("http://news.org/daily/world").alias("url"))
    rows = filter_urls(few.union(many), {"example.org/": "allow"}).where("page_id < 12").collect()
    assert {r.page_id: r.verdict for r in rows} == {0: "block", 1: "block", 2: "block", 3: "block", 10: "allow", 11: "allow"}


def test_blocked_hosts_teach_their_words(spark):
    # Made-up hosts without any of the listed words; "replica" and "watches" are typical for those that a rule blocks.
    urls = [f"http://{name}.bad.net/" for name in ("replica-watches", "cheap-replica", "replica-bags", "watches")]
    urls += ["http://replica-watches.com/", "http://daily-news.com/"] + [f"http://news{k}.org/daily" for k in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = lambda rules: {r.page_id: r.verdict for r in filter_urls(pages, rules).collect()}
    assert (verdicts({"bad.net/": "block"})[4], verdicts({"bad.net/": "block"})[5]) == ("block", "allow")
    assert verdicts({"bad.net/some/path": "block"})[4] == "allow"


def test_rules_count_like_brute_force(spark, documents):
    texts = invented_texts()
    for row in apply_rules(documents).collect():
        words = (texts[row.doc_id] or "").split()
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = collections.Counter(windows)
        repeated = {i for k, w in enumerate(windows) if counts[w] > 1 for i in range(k, k + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_rare_words_count_in_a_large_corpus(spark):
    # Made-up words: 30 in the same order in eight texts, in another in one, beside a million others.
    words = [f"rare{i}" for i in range(30)]
    texts = [" ".join([*words, f"end{i}"]) for i in range(8)] + [" ".join(words[::-1]), "common " * 500_000, "usual " * 500_000, None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, many = ({r.doc_id: r.log_perplexity for r in with_log_perplexity(rows.repartition(n)).collect()} for n in (1, 4))
    assert one[0] + 1 < one[8] and one[11] is None
    assert one == pytest.approx(many)


def test_easily_predicted_texts_are_rejected_and_copies_kept(spark):
    # Made-up texts: usual ones, 150 copies of one of them, and one that only mixes four words.
    rng = random.Random(5)
    texts = [" ".join(f"w{int(300 * rng.random() ** 2)}" for _ in range(80)) for _ in range(300)]
    texts += texts[:1] * 150 + [" ".join(rng.choice(["buy", "now", "cheap", "deal"]) for _ in range(400))]
    rows = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    judged = {r.doc_id: r for r in apply_rules(rows.repartition(3)).collect()}
    assert not judged[450].base_failed and not judged[450].kept
    assert all(judged[i].kept for i in [0, *range(300, 450)])
    assert sum(judged[i].kept for i in range(300)) > 290


@pytest.mark.parametrize("module", [quality, toxicity])
def test_classifiers_on_unseen_texts(module):
    # Invented examples: label 1 has a word that label 0 never has.
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdefg"), 4))
    texts = [(" ".join(word() for _ in range(40)) + (" #zq# " * 2 if i % 2 else "")).encode() for i in range(400)]
    labels = [i % 2 for i in range(400)]
    model = module.train(list(zip(texts[:300], labels[:300])))
    right = (model.scores(pa.array(texts[300:], pa.binary())) >= 0.5) == np.array(labels[300:], bool)
    assert right.mean() > 0.95
    odd = module.train([]).scores(pa.array([None, "", "x" * 100_000]))
    assert np.allclose(odd, 0.5)


def test_pipeline_stages_keep_columns_and_rows(spark, documents):
    rows = documents.drop("key")
    mixed = corpus_pipeline.mix_to_weights(spark, rows, "")
    assert mixed.columns == rows.columns and mixed.count() > 0
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, rows, "")
    assert single.columns == rows.columns and single.where("doc_id in (9, 10)").count() == 0
    assert corpus_pipeline.deal_to_shards(spark, rows, "").count() == rows.count()
