"""Web archives: writing captures as WARC records and assembling them again from their parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = "WARC/1.1\r\n"
_BREAK = "\r\n\r\n"
_HTTP_ANSWER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _BREAK
_RECORD = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
           "date string, content_type string, payload binary, payload_bytes long, payload_digest string")
_HEADERS = {"warc-record-id": "record_id", "warc-type": "record_type", "warc-concurrent-to": "concurrent_to",
            "warc-refers-to": "refers_to", "warc-target-uri": "target_uri", "warc-date": "date",
            "content-type": "content_type"}


def _record_id(*parts: Column) -> Column:
    """A record id that depends on the capture alone, so that a repeated task writes the same one."""
    digest = F.md5(F.to_json(F.array(*[F.coalesce(p.cast("string"), F.lit("null")) for p in parts])))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: dict[str, Column], block: Column) -> Column:
    """A record without the blank lines that end it. Headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n"))
             for name, value in headers.items()]
    return F.concat(F.lit(_VERSION), *[F.coalesce(line, F.lit("")) for line in lines],
                    F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(_BREAK), block)


def write_warc(pages: DataFrame, path: str, date: str, min_shared_bytes: int = 1000) -> None:
    """Archive pages as gzipped WARC files in a new folder, by Spark's own text writer.

    Needs columns ``page_id``, ``url`` and ``html``; others are ignored. Every page becomes a
    response record with its HTML in UTF-8, a request record and a metadata record that names the
    page id; the last two point at the first as concurrent. Of pages with equal payloads of at least
    ``min_shared_bytes``, only that with the largest id is stored in full, the others are revisits
    that refer to it. A null HTML is an empty payload, a null url leaves its header out, and line
    breaks in urls become spaces. Rows that repeat a page id, url and payload share one record id.
    """
    digest, html = F.sha1(F.col("html").cast("binary")), F.coalesce("html", F.lit(""))
    captures = pages.select("page_id", "url", html.alias("html")).withColumn("digest", digest)
    shared = (captures.where(F.octet_length("html") >= min_shared_bytes).groupBy("digest")
              .agg(F.max(F.struct("page_id", "url")).alias("full"), F.count("*").alias("n")).where("n > 1")
              .select(F.col("digest").alias("shared"), "full"))
    joined = captures.join(shared, captures["digest"] == shared["shared"], "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("full.page_id")) & F.col("shared").isNotNull(), F.lit(False))
    record_id = _record_id(F.col("page_id"), F.col("url"), F.col("digest"))
    about = {"WARC-Target-URI": F.col("url"), "WARC-Date": F.lit(date)}
    part = lambda kind, content, block: _record(
        {"WARC-Type": F.lit(kind), "WARC-Record-ID": _record_id(F.lit(kind), record_id), **about,
         "WARC-Concurrent-To": record_id, "Content-Type": F.lit(content)}, block)
    answer = _record(
        {"WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": record_id, **about,
         "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
         "WARC-Refers-To": F.when(revisit, _record_id(F.col("full.page_id"), F.col("full.url"), F.col("digest"))),
         "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
         "Content-Type": F.lit("application/http; msgtype=response")},
        F.concat(F.lit(_HTTP_ANSWER), F.when(revisit, "").otherwise(F.col("html"))))
    request = part("request", "application/http; msgtype=request", F.concat(
        F.lit("GET "), F.coalesce(F.regexp_replace("url", r"\s+", "%20"), F.lit("/")), F.lit(" HTTP/1.1" + _BREAK)))
    metadata = part("metadata", "application/warc-fields", F.concat(
        F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")))
    (joined.select(F.explode(F.array(answer, request, metadata)).alias("value"))
     .write.option("lineSep", _BREAK).option("compression", "gzip").text(path))


def _parsed(data: bytes) -> dict | None:
    """The record in ``data``, which begins after the version line; None if it isn't all there."""
    head, found, block = data.partition(b"\r\n\r\n")
    fields = dict(line.partition(b":")[::2] for line in head.split(b"\r\n"))
    fields = {name.strip().lower().decode("latin-1"): value.strip() for name, value in fields.items()}
    length = int(fields.get("content-length", b"0"))
    if not found or len(block) < length:
        return None
    block = block[:length]
    out = {column: fields[name].decode("utf-8", "replace") if name in fields else None
           for name, column in _HEADERS.items()}
    http = (out["content_type"] or "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if http else block
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}


def _records(batches: Iterator[pa.RecordBatch], payloads: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Parse records from the pieces between version lines; a payload that holds such a line is put together."""
    held, file = None, None
    for batch in batches:
        out = []
        for piece, path in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            piece = piece.as_py()
            if path != file:  # what stands before a file's first record is empty
                held, file = None, path
                if not piece.strip():
                    continue
            held = piece if held is None else held + _VERSION.encode() + piece
            record = _parsed(held)
            if record:
                held = None
                small = record["record_type"] not in ("response", "resource", "conversion")
                out.append(record if payloads or small else record | {"payload": None})
        yield pa.RecordBatch.from_pylist(out, schema)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record of gzipped WARC 1.1 files, read as a stream by Spark's text reader.

    ``payload`` is the block without HTTP headers. If ``payloads`` is false, it is null for captured
    content; length and SHA-1 are always those of the bytes read. No task holds more than a batch of records.
    """
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in (x.split() for x in _RECORD.split(", "))])
    pieces = spark.read.option("lineSep", _VERSION).text(path).select(
        F.col("value").cast("binary"), F.col("_metadata.file_path"))
    return pieces.mapInArrow(lambda batches: _records(batches, payloads, schema), _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each response or revisit record, with what was recorded beside it.

    Request and metadata records are joined through their concurrent-to identifier. A revisit takes
    length, digest and payload from the response that it refers to, which is nested as ``original``
    with its metadata. Parts that are missing are null, several of one kind form a list, and an
    empty archive gives no rows.
    """
    def beside(kind: str) -> DataFrame:
        return (records.where(F.col("record_type") == kind).groupBy(F.col("concurrent_to").alias("record_id"))
                .agg(F.array_sort(F.collect_set(F.struct("content_type", "payload"))).alias(kind)))

    answers = records.where(F.col("record_type").isin("response", "revisit"))
    whole = answers.join(beside("metadata"), "record_id", "left")
    stored = (answers.where(F.col("record_type") == "response").dropDuplicates(["record_id"])
              .join(beside("metadata"), "record_id", "left")
              .select(F.col("record_id").alias("refers_to"), F.struct(
                  "payload", "payload_bytes", "payload_digest", "metadata").alias("original")))
    own = F.col("original").isNull()
    return (whole.join(beside("request"), "record_id", "left").join(stored, "refers_to", "left")
            .select("record_id", "record_type", "target_uri", "date", "refers_to", "request", "metadata", "original",
                    *[F.when(own, F.col(x)).otherwise(F.col(f"original.{x}")).alias(x)
                      for x in ("payload", "payload_bytes", "payload_digest")]))


def page_id(metadata: Column) -> Column:
    """The page id that ``write_warc`` left in a capture's metadata."""
    text = F.element_at(metadata, 1)["payload"].cast("string")
    return F.regexp_extract(text, r"page-id: (\S+)", 1).try_cast("long")
