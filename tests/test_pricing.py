"""Price recommendations on a made-up market, and blocks of comparable listings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nightledger.plans import jobs, pricing
from tests.conftest import data_dir, normalize_rows

TODAY = dt.date(2022, 7, 11)
NO_COMPARABLES = "listing_id long, comparable_price double"


def nights(spark, rows):
    return spark.createDataFrame(rows, "listing_id long, calendar_date date, is_available boolean, reservation_count long, nightly_price double")


def test_falling_demand_sets_the_price(spark):
    # Each week has one price, at which the first 150 - price of 100 listings are booked: 75 a night earns the most.
    past = [(i, TODAY - dt.timedelta(days=7 * week + day), i >= 150 - price, int(i < 150 - price), float(price))
            for week, price in enumerate((60, 80, 100, 120, 140)) for day in range(1, 8) for i in range(100)]
    coming = [(i, TODAY, i < 10, 0, 100.0) for i in range(20)]
    clean = spark.createDataFrame([(i, "Center") for i in range(100)], "listing_id long, host_neighborhood string")
    rows = pricing.nightly_price_recommendation(nights(spark, past + coming), clean, spark.createDataFrame([], NO_COMPARABLES),
                                                strength=1e9).collect()
    assert sorted(r.listing_id for r in rows) == list(range(10))  # nights that the owner blocked get none
    assert {r.recommended_price for r in rows} == {75.0}
    assert all(r.booking_chance == pytest.approx(0.75) for r in rows)


def test_market_without_bookings_gets_no_recommendation(spark):
    clean = spark.createDataFrame([(1, None)], "listing_id long, host_neighborhood string")
    rows = [(1, TODAY - dt.timedelta(days=7), True, 0, 50.0), (1, TODAY, True, 0, None)]
    assert pricing.nightly_price_recommendation(nights(spark, rows), clean, spark.createDataFrame([], NO_COMPARABLES)).count() == 0


def test_small_blocks_find_the_same_comparables(spark, monkeypatch):
    folder = f"{data_dir()}/sf0.01"
    whole = normalize_rows(jobs.comparable_listing_prices(spark, folder).collect())
    monkeypatch.setattr(pricing, "_LISTINGS_AT_ONCE", 2)
    assert normalize_rows(jobs.comparable_listing_prices(spark, folder).collect()) == whole and whole


def test_erasing_a_host_keeps_all_rows(spark):
    folder = f"{data_dir()}/sf0.001"
    before = jobs.Pipeline(spark, folder)
    host = before.listings.where("host_id is not null").groupBy("host_id").count().orderBy(F.desc("count"), "host_id").first()[0]
    after = before.without_host(host)
    held = before.listings.where(F.col("host_id") == host)
    assert after.listings.where(F.col("host_id") == host).count() == 0
    assert after.listings.count() == before.listings.count() and held.count() > 0
    personal = ["host_id", "host_name", "host_since", "host_location", "host_verifications"]
    kept = [c for c in before.listings.columns if c not in personal]
    assert after.listings.select(kept).exceptAll(before.listings.select(kept)).count() == 0
    assert after.listings.exceptAll(before.listings).select(personal).distinct().collect() == [(None,) * 5]
    again = after.without_host(host)
    assert again.listings.exceptAll(after.listings).count() == 0
