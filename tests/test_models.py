"""Held-out accuracy of the two learned models on the real tables."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from nightledger.plans import jobs
from nightledger.plans.analyses import days_with_neighborhood, is_reserved
from nightledger.plans.models import booked_nights_forecast
from nightledger.plans.rentals import calendar_clean, calendar_daily, listings_clean
from nightledger.sources.raw import read_raw
from tests.conftest import data_dir


def _daily(spark, folder):
    return calendar_daily(calendar_clean(read_raw(spark, folder, "listing_calendar")))


def _auc(scored) -> float:
    """Rank-based ROC AUC (Mann-Whitney), computed with Spark aggregates."""
    ranked = scored.select("probability", "label").withColumn(
        "r", F.rank().over(Window.orderBy("probability")))
    # Average ranks for ties.
    ties = ranked.groupBy("probability").agg(F.avg("r").alias("r0"), F.count("*").alias("c"))
    avg_rank = ranked.join(ties, "probability").select(
        "label", (F.col("r0") + (F.col("c") - 1) / 2.0).alias("ar"))
    stats = avg_rank.agg(F.sum(F.when(F.col("label"), F.col("ar"))).alias("s"),
                         F.count_if(F.col("label")).alias("p"),
                         F.count_if(~F.col("label")).alias("n")).first()
    return (stats.s - stats.p * (stats.p + 1) / 2.0) / (stats.p * stats.n)


def test_booking_probability_auc(spark):
    folder = f"{data_dir()}/sf0.01"
    pred = jobs.booking_probability_model(spark, folder)
    daily = _daily(spark, folder).select(
        "listing_id", "calendar_date", (F.col("reservation_count") > 0).alias("label"))
    scored = pred.join(daily, ["listing_id", "calendar_date"])
    assert pred.count() == scored.count()
    assert pred.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert _auc(scored) >= 0.60


def test_nightly_price_error(spark):
    folder = f"{data_dir()}/sf0.01"
    pred = jobs.nightly_price_model(spark, folder)
    daily = _daily(spark, folder).where(F.col("nightly_price") > 0)
    rel = pred.join(daily, ["listing_id", "calendar_date"]).select(
        (F.abs(F.col("predicted_price") - F.col("nightly_price")) / F.col("nightly_price"))
        .alias("e"))
    assert pred.where(F.col("predicted_price") < 0).count() == 0
    assert rel.agg(F.median("e")).first()[0] <= 0.20


def test_booked_nights_forecast_error(spark):
    folder = f"{data_dir()}/sf0.01"
    rows = jobs.booked_nights_forecast(spark, folder).collect()
    actual = {(r.week_start, r.host_neighborhood): r["count"] for r in days_with_neighborhood(
        _daily(spark, folder).where(is_reserved()), listings_clean(read_raw(spark, folder, "listings")))
        .groupBy(F.trunc("calendar_date", "week").alias("week_start"), "host_neighborhood").count().collect()}
    weeks = {r.week_start for r in rows}
    assert len(weeks) == 14 and len(rows) == len({(r.week_start, r.host_neighborhood) for r in rows})
    total = sum(n for (week, _), n in actual.items() if week in weeks)
    by_row = {(r.week_start, r.host_neighborhood): r.forecast_nights - actual.get((r.week_start, r.host_neighborhood), 0) for r in rows}
    assert sum(map(abs, by_row.values())) <= 0.35 * total
    assert sum(abs(sum(e for (week, _), e in by_row.items() if week == w)) for w in weeks) <= 0.15 * total


def test_forecast_uses_nothing_extracted_later(spark):
    calendar = read_raw(spark, f"{data_dir()}/sf0.001", "listing_calendar")
    clean = listings_clean(read_raw(spark, f"{data_dir()}/sf0.001", "listings"))
    known = calendar.where("extracted_at < '2022-04-01'")
    assert sorted(booked_nights_forecast(known, clean).collect(), key=str) == sorted(booked_nights_forecast(calendar, clean).collect(), key=str)
    empty = booked_nights_forecast(calendar.limit(0), clean)
    assert empty.agg(F.sum("forecast_nights")).first()[0] == 0
