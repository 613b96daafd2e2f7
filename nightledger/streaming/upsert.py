"""Listings dimension: one row per listing id, the latest scraped row winning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.sources.raw import LISTINGS_SCHEMA
from nightledger.streaming.batches import append_batch, read_batches

COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields]


def latest_per_id(rows: DataFrame) -> DataFrame:
    """Per id, the row with the latest last_scraped (NULL only if all are NULL).

    ``max_by`` over the whole row is an ordinary aggregate: it folds map-side,
    so an id repeated across many rows or batches costs one buffer per task.
    """
    order = F.struct(F.col("last_scraped").isNotNull(), F.col("last_scraped"))
    best = (rows.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.max_by(F.struct(*COLUMNS), order).alias("_r")))
    return best.select(*[F.col("_r")[c].alias(c) for c in COLUMNS])


class ListingsDimension:
    """The dimension, stored as the latest rows of each batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one batch of listing export rows."""
        append_batch(latest_per_id(batch.select(*COLUMNS)), self.path, batch_id)

    def read(self) -> DataFrame:
        return latest_per_id(read_batches(self.spark, self.path, LISTINGS_SCHEMA))
