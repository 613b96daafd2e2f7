"""Text operators and pipeline stages on empty tables, nulls in every column, repeated rows and clashing names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nightledger.llm import queries
from nightledger.llm.near_duplicates import find_near_duplicates
from nightledger.llm.repeated_spans import remove_repeated_spans
from nightledger.llm.text_rules import apply_rules
from nightledger.llm.urls import filter_urls
from nightledger.llm.warc import assemble_captures, page_id, read_warc, write_warc
from nightledger.session import new_run_folder

# Names that operators and stages use for columns of their own.
CLASHING = ["id", "size", "key", "piece", "range", "shards", "document", "copies", "overlap", "spans", "mixed_id",
            "dealt_id", "component_id", "cluster", "score", "label", "text_crc32"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{x} string" for x in CLASHING)
ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa"


def odd_documents(spark):
    """Made-up rows: a repeated one, one without any value, null ids with texts of their own, and a very long text."""
    long = " ".join(f"w{i}" for i in range(60_000))
    texts = [(1, "plain words " + " ".join(f"a{i}" for i in range(40))), (2, None), (3, ""), (4, " \n\t"), (5, long),
             (6, f"before {ITEM} after"), (None, None), (None, "text without id"), (None, "other text without id")]
    texts += texts[:1]
    rows = [(i, text, None if i is None else "en", None if i == 3 else "web", None, *["x"] * len(CLASHING)) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folders(spark):
    """A data folder with odd rows and one whose tables are all empty."""
    tables = {
        "documents": odd_documents(spark),
        "labels": spark.createDataFrame([(1, 1, 0), (1, 1, 0), (5, 0, None), (None, 1, 1), (6, None, 1), (99, 1, 1)],
                                        "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("b", ITEM), ("b", ITEM), ("n", None), (None, "unseen words")],
                                           "item_id string, text string"),
        "pages": spark.createDataFrame(
            [(1, "http://a.org/", "<p>x</p>", "x"), (1, "http://a.org/", "<p>x</p>", "x"), (2, None, None, None),
             (None, "no scheme", "y", None)], "page_id long, url string, html string, host string"),
    }
    odd, empty = (new_run_folder(spark, name) for name in ("odd", "empty"))
    for name, table in tables.items():
        table.write.parquet(f"{odd}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return {"odd": odd, "empty": empty}


ON_DOCUMENTS = [
    queries.near_duplicate_components, queries.sampled_splitter_shards, queries.source_mix,
    queries.benchmark_contamination, queries.repeated_spans, queries.quality_classifier, queries.perplexity_rules,
    queries.toxicity_classifier, queries.repeated_bytes]


@pytest.mark.parametrize("query", ON_DOCUMENTS, ids=lambda f: f.__name__)
def test_every_row_of_documents_gets_a_result(spark, folders, query):
    ids = [row.doc_id for row in query(spark, folders["odd"]).select("doc_id").collect()]
    assert sorted(ids, key=str) == sorted([1, 1, 2, 3, 4, 5, 6, None, None, None], key=str)
    assert query(spark, folders["empty"]).count() == 0


@pytest.mark.parametrize("query", [queries.archived_pages, queries.url_verdicts], ids=lambda f: f.__name__)
def test_every_page_gets_a_result(spark, folders, query):
    ids = [row.page_id for row in query(spark, folders["odd"]).select("page_id").collect()]
    assert sorted(ids, key=str) == [1, 1, 2, None]
    assert query(spark, folders["empty"]).count() == 0


def test_texts_of_rows_without_id(spark):
    documents = odd_documents(spark)
    near = find_near_duplicates(documents).where("doc_id is null").collect()
    assert sorted((row.n_shingles, row.component_id) for row in near) == [(0, None), (1, None), (1, None)]
    kept = {row.text for row in remove_repeated_spans(documents).where("doc_id is null").collect()}
    assert kept == {"", "text without id", "other text without id"}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=lambda x: x if isinstance(x, str) else "")
def test_stage_on_odd_rows(spark, folders, name, stage):
    documents = spark.read.parquet(f"{folders['odd']}/documents.parquet")
    out = stage(spark, documents, folders["odd"])
    assert set(documents.columns) <= set(out.columns) and len(set(out.columns)) == len(out.columns)
    if name != "sharding":
        assert out.columns == documents.columns
    given = {(row.doc_id, row.text) for row in documents.collect()}
    assert {(row.doc_id, row.text) for row in out.collect()} <= given
    none = spark.read.parquet(f"{folders['empty']}/documents.parquet")
    assert stage(spark, none, folders["empty"]).count() == 0


def test_stages_keep_what_they_have_nothing_against(spark, folders):
    documents = spark.read.parquet(f"{folders['odd']}/documents.parquet")
    ids = lambda rows: sorted((str(row.doc_id), row.text or "") for row in rows.collect())
    clean = corpus_pipeline.drop_contaminated(spark, documents, folders["odd"])
    assert ids(clean) == ids(documents.where("doc_id is null or doc_id != 6"))
    assert ids(corpus_pipeline.drop_contaminated(spark, documents, folders["empty"])) == ids(documents)
    assert ids(corpus_pipeline.deal_to_shards(spark, documents, "")) == ids(documents)
