"""Labelled texts for training classifiers, and the rows that are kept out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all ids, chosen by their CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_documents: int,
                    max_bytes: int) -> list[tuple[bytes, int]]:
    """Up to ``max_documents`` labelled texts outside the held-out rows, in an order that reruns repeat.

    Texts of more than ``max_bytes`` are passed over, so that max_documents * max_bytes bounds what
    comes to the driver. Rows with a null label or text are no examples.
    """
    order = F.xxhash64("doc_id")
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(order, "doc_id", "label").limit(max_documents))
    texts = (documents.select("doc_id", F.col("text").cast("binary").alias("text"))
             .where(F.octet_length("text") <= max_bytes)
             .join(F.broadcast(chosen), "doc_id")  # at most max_documents ids
             .orderBy(order, "doc_id", "label", "text").limit(max_documents))
    return [(bytes(row.text), row.label) for row in texts.select("text", "label").toLocalIterator()]
