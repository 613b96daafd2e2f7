"""Streamed and incremental tables end equal to the batch build, across a
stop and restart and a replayed batch."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from nightledger.plans.jobs import Pipeline
from nightledger.plans.rentals import amenity_changes_staged, amenity_history, calendar_clean, calendar_daily
from nightledger.sources.raw import  read_raw
from nightledger.streaming.upsert import ListingsDimension, latest_per_id
from tests.conftest import data_dir, normalize_rows


def _parts(df, col, n):
    """Split rows into n slices of a time column (made-up arrival order)."""
    t = F.unix_micros(F.col(col).cast("timestamp"))
    lo, hi = df.agg(F.min(t), F.max(t)).first()
    width = (hi - lo) / n + 1
    b = F.floor((t - F.lit(lo)) / F.lit(width))
    return [df.where(b == i) for i in range(n)]


def test_listings_upsert_batches(spark):
    folder = f"{data_dir()}/sf0.01"
    raw = read_raw(spark, folder, "listings")
    expected = latest_per_id(raw).select("id", "last_scraped")
    dim = ListingsDimension(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    parts = _parts(raw.where(F.col("last_scraped").isNotNull()), "last_scraped", 3)
    for i, part in enumerate(parts):
        dim.apply_batch(part, i)
    dim.apply_batch(parts[0], 0)
    got = dim.read().select("id", "last_scraped")
    assert normalize_rows(got.collect()) == normalize_rows(expected.collect())


def test_build_survives_an_amenity_named_like_a_verification(spark):
    source = f"{data_dir()}/sf0.001"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("listings", "listing_calendar", "amenity_changes"):
        rows = read_raw(spark, source, name)
        if name == "amenity_changes":  # made up for the test: an amenity with a method's name
            rows = rows.withColumn("amenities", F.when(F.col("amenities").startswith("["), F.lit('["Email", "Pool"]')).otherwise(F.col("amenities")))
        rows.write.parquet(f"{folder}/{name}.parquet")
    mart = Pipeline(spark, folder).full_mart()
    assert {"email", "amenity_email", "pool"} <= set(mart.columns) and len(set(mart.columns)) == len(mart.columns)
    assert mart.where("amenity_email").count() == mart.where("pool").count() > 0
