"""Worked examples of booking, gap and portfolio analyses on calendars made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from nightledger.plans import analyses as A
from nightledger.plans import bookings as B
from nightledger.plans import checks as C
from nightledger.plans import diagnostics as D
from nightledger.plans import jobs
from nightledger.plans import rentals as R
from nightledger.sources.raw import AMENITY_CHANGES_SCHEMA, CALENDAR_SCHEMA, UNIT_CALENDAR_SCHEMA
from tests.conftest import data_dir

DAY, TIME = dt.date, dt.datetime


def calendar(spark, *rows):
    """Rows of (listing, date, reservation, price, extracted) with open limits."""
    return spark.createDataFrame([(lid, day, "f" if res else "t", res or "NULL", price, 1, 30, seen)
                                  for lid, day, res, price, seen in rows], CALENDAR_SCHEMA)


def changes(spark, *rows):
    return spark.createDataFrame([(lid, at, text, at + dt.timedelta(days=1)) for lid, at, text in rows],
                                 AMENITY_CHANGES_SCHEMA)


def tuples(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


EARLY, LATE = TIME(2022, 1, 10), TIME(2022, 2, 1)


def test_rows_extracted_at_the_close_or_later_restate_a_month(spark):
    raw = calendar(spark,
                   (1, DAY(2022, 1, 5), "7", 100.0, EARLY),                                     # known, unchanged
                   (1, DAY(2022, 1, 5), "7", 100.0, LATE),
                   (1, DAY(2022, 1, 6), None, 100.0, EARLY), (1, DAY(2022, 1, 6), "8", 90.0, LATE),  # booked later
                   (1, DAY(2022, 1, 7), "9", None, LATE))                                       # seen only later
    assert tuples(B.month_close_restatement(raw)) == [(DAY(2022, 1, 1), 1, 3, 100.0, 200.0, 2)]


def test_booking_pace_keeps_months_without_new_bookings(spark):
    raw = calendar(spark,
                   (1, DAY(2022, 4, 1), "7", 1.0, TIME(2022, 1, 1)), (1, DAY(2022, 4, 1), "7", 1.0, TIME(2022, 3, 9)),
                   (1, DAY(2022, 4, 2), "7", 1.0, TIME(2022, 3, 9)), (1, DAY(2022, 4, 3), None, 1.0, TIME(2022, 6, 1)))
    assert tuples(B.booking_pace_by_stay_month(raw)) == [
        (DAY(2022, 4, 1), DAY(2022, 2, 1), 1, 0.5), (DAY(2022, 4, 1), DAY(2022, 3, 1), 1, 0.5),
        (DAY(2022, 4, 1), DAY(2022, 4, 1), 2, 1.0)]


def test_stays_count_shared_days_once_each(spark):
    daily = R.calendar_daily(R.calendar_clean(calendar(
        spark, (1, DAY(2022, 1, 5), "7", 100.0, EARLY), (1, DAY(2022, 1, 5), "8", 100.0, EARLY),
        (1, DAY(2022, 1, 7), "8", 50.0, EARLY), (2, DAY(2022, 1, 5), "9", None, EARLY),
        (3, DAY(2022, 1, 5), None, 10.0, EARLY))))
    assert tuples(B.reservation_revenue_reconciliation(daily)) == [(1, 150.0, 250.0, 100.0, 1), (2, 0.0, 0.0, 0.0, 0)]
    assert tuples(A.reservation_stays(daily)) == [
        (1, 7, DAY(2022, 1, 5), DAY(2022, 1, 5), 1, 100.0, True),
        (1, 8, DAY(2022, 1, 5), DAY(2022, 1, 7), 2, 150.0, False),
        (2, 9, DAY(2022, 1, 5), DAY(2022, 1, 5), 1, None, True)]


def test_a_week_is_bookable_only_without_gaps(spark):
    days = [DAY(2022, 1, 1) + dt.timedelta(days=k) for k in range(8)]
    rows = [(1, day, None, 10.0, EARLY) for day in days] + [(2, day, None, 20.0, EARLY) for day in days if day.day != 3]
    daily = R.calendar_daily(R.calendar_clean(calendar(spark, *rows)))
    clean = spark.createDataFrame([(1, "Fenway"), (1, None)], "listing_id long, host_neighborhood string")
    assert tuples(B.bookable_week_supply(daily, clean)) == [
        (DAY(2022, 1, 1), "Fenway", 1, 70.0, 70.0), (DAY(2022, 1, 2), "Fenway", 1, 70.0, 70.0)]


def test_lift_of_an_added_amenity(spark):
    log = changes(spark, (1, TIME(2022, 1, 1), '["Wifi"]'), (1, TIME(2022, 1, 6, 9), '["Wifi","Pool"]'),
                  (2, TIME(2022, 1, 6), '["Sauna"]'))
    daily = R.calendar_daily(R.calendar_clean(calendar(
        spark, *[(lid, DAY(2022, 1, 5), None, 1.0, EARLY) for lid in (1, 2)],
        (1, DAY(2022, 1, 7), "5", 1.0, EARLY), (2, DAY(2022, 1, 7), None, 1.0, EARLY))))
    assert tuples(B.amenity_addition_lift(R.amenity_changes_clean(log), daily)) == [("pool", 1, 0.0, 0.5, 0.5)]


def test_gap_day_names_the_next_change(spark):
    log = changes(spark, (1, TIME(2022, 1, 1), '["a"]'), (1, TIME(2022, 1, 4, 15), '["b"]'), (1, TIME(2022, 1, 8), '["c"]'))
    history = R.amenity_history(R.amenity_changes_staged(log), DAY(2022, 7, 11))
    daily = spark.createDataFrame([(1, DAY(2022, 1, k)) for k in range(1, 10)], "listing_id long, calendar_date date")
    assert tuples(D.amenity_gap_days(daily, history)) == [(1, DAY(2022, 1, 4), TIME(2022, 1, 4, 15))]


def test_host_without_calendar_and_late_rows(spark):
    clean = spark.createDataFrame([(1, 10, DAY(2015, 1, 1)), (2, 11, None)],
                                  "listing_id long, host_id long, host_since date")
    raw = calendar(spark, (1, DAY(2022, 1, 5), "7", None, EARLY), (1, DAY(2022, 1, 20), None, 9.0, EARLY))
    assert tuples(A.host_portfolio_summary(R.calendar_daily(R.calendar_clean(raw)), clean)) == [
        (10, 1, 2, 1, 0.0, DAY(2015, 1, 1)), (11, 1, 0, 0, 0.0, None)]


def test_adoption_counts_listings_covered_at_month_start(spark):
    std = spark.createDataFrame(
        [(1, "pool", TIME(2021, 7, 1), TIME(2021, 8, 1)), (2, "wifi", TIME(2021, 7, 1, 8), TIME(2021, 8, 5))],
        "listing_id long, amenity string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    assert tuples(A.amenity_adoption_monthly(std)) == [
        (DAY(2021, 7, 1), "pool", 1, 1, 1.0), (DAY(2021, 8, 1), "pool", 1, 2, 0.5), (DAY(2021, 8, 1), "wifi", 1, 2, 0.5)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_models_are_published_by_name(spark, folder):
    rows = {r.relation_name: r for r in jobs.published_relations(spark, f"{data_dir()}/{folder}").collect()}
    assert len(rows) == 12 and sum(r.stored for r in rows.values()) == 6
    assert spark.sql("SELECT count(wifi) FROM listing_daily_mart").first()[0] > 0
    assert spark.table("calendar_daily").count() == rows["calendar_daily"].row_count


def test_flags_come_with_the_version_join(spark):
    """Amenity flags need no join of the days beyond those of the mart itself."""
    built = jobs.Pipeline(spark, f"{data_dir()}/sf0.001")
    joins = [df._jdf.queryExecution().optimizedPlan().toString().count("Join ")
             for df in (built.mart_with_flags({"pool": "pool"}), built.mart_core)]
    assert joins[0] == joins[1]


def test_only_the_market_is_broadcast_to_find_what_amenities_pay(spark):
    log = R.amenity_changes_clean(changes(spark, (1, EARLY, '["wifi"]'), (1, LATE, '["wifi", "pool"]')))
    daily = R.calendar_daily(R.calendar_clean(calendar(
        spark, *[(lid, DAY(2022, 2, 1) + dt.timedelta(days=n), "7" if lid == 1 and n > 0 else None, 1.0, EARLY)
                 for lid in (1, 2) for n in (-1, 1)])))
    lift = B.amenity_addition_lift(log, daily)
    assert tuples(lift) == [("pool", 1, 0.0, 0.5, 0.5)]
    plan = lift._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("BroadcastExchange") == 1


def tasks(df):
    return df.rdd.getNumPartitions()


def test_listing_days_stay_spread_over_all_shuffle_partitions(spark):
    daily = R.calendar_daily(R.calendar_clean(calendar(spark, (1, DAY(2022, 1, 5), "7", 1.0, EARLY))))
    assert tasks(C.check_daily_grain(daily)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_stays_are_judged_by_the_minimum_of_their_first_night(spark):
    nights = [(1, DAY(2022, 1, 5), "f", "7", 1.0, 3, 30, EARLY), (1, DAY(2022, 1, 6), "f", "7", 1.0, 1, 30, EARLY),
              (2, DAY(2022, 1, 5), "f", "8", 1.0, None, 30, EARLY), (2, DAY(2022, 1, 6), "f", "8", 1.0, 9, 30, EARLY)]
    daily = R.calendar_daily(R.calendar_clean(spark.createDataFrame(nights, CALENDAR_SCHEMA)))
    short = A.min_stay_violations(A.reservation_stays(daily, ["minimum_nights"]))
    assert tuples(short) == [(1, 7, DAY(2022, 1, 5), 2, 3)]
    assert tasks(short) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_lost_reservations_stay_spread_over_all_shuffle_partitions(spark):
    raw = calendar(spark, (1, DAY(2022, 1, 5), "7", 9.0, EARLY), (1, DAY(2022, 1, 5), None, 9.0, LATE))
    lost = B.reservation_cancellations(raw, spark.createDataFrame([], UNIT_CALENDAR_SCHEMA))
    assert tuples(lost) == [(1, 7, 1, 1, 0, 9.0, LATE)]
    assert tasks(lost) == int(spark.conf.get("spark.sql.shuffle.partitions"))
