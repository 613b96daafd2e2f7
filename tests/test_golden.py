"""Hand-worked examples: a tiny listings mart built from rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nightledger.functions.text import (
    clean_string,
    extract_number,
    flag_name,
    parse_currency,
    parse_json_list,
    sentinel_to_int,
    split_location,
)
from nightledger.operators.temporal import consecutive_runs, point_in_time_join, validity_intervals
from nightledger.plans import analyses as A
from nightledger.plans import rentals as R
from nightledger.sources.raw import AMENITY_CHANGES_SCHEMA, CALENDAR_SCHEMA, LISTINGS_SCHEMA

D = dt.date
TS = dt.datetime


def listings_rows(spark):
    base = dict(name="Flat", host_name="Host", host_since=TS(2015, 1, 1),
                property_type="Apartment", room_type="Entire home/apt", accommodates=2,
                bathrooms_text="1 bath", bedrooms=1, beds=1, price="$100.00",
                number_of_reviews=3, first_review=D(2019, 1, 1), last_review=D(2021, 1, 1),
                review_scores_rating=4.5, last_scraped=D(2022, 7, 1))
    rows = [
        dict(base, id=1, host_id=10, host_location="Boston, Massachusetts, United States",
             neighborhood="Back Bay", host_verifications='["email","phone","email"]'),
        dict(base, id=2, host_id=10, host_location="massachusetts", neighborhood="Back Bay",
             host_verifications='["email"]'),
        dict(base, id=3, host_id=11, host_location="Boston, MA", neighborhood=None,
             host_verifications="[]"),
        dict(base, id=None, host_id=12, host_location="US", neighborhood="Fenway",
             host_verifications='["email"]'),
    ]
    names = [f.name for f in LISTINGS_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], LISTINGS_SCHEMA)


def changes_rows(spark):
    x = TS(2022, 1, 1)
    rows = [
        (1, TS(2021, 7, 1), '["Wifi","Lockbox","First aid kit"]', x),
        (1, TS(2021, 7, 14), '["Air conditioning","Lockbox","First aid kit",'
                              '"HDTV with Netflix, standard cable"]', x),
        (2, TS(2021, 7, 13), '["Shampoo","Conditioner"]', x),
        (3, TS(2021, 7, 1), "[]", x),
    ]
    return spark.createDataFrame(rows, AMENITY_CHANGES_SCHEMA)


CALENDAR_CSV = """\
1,2021-07-12,t,NULL,100,1,2
1,2021-07-13,t,NULL,100,1,30
1,2021-07-14,t,NULL,100,1,30
1,2021-07-15,t,NULL,110,1,30
1,2021-07-15,f,7,120,1,30
1,2021-07-16,t,NULL,100,1,30
1,2021-07-17,t,NULL,100,1,30
1,2022-07-11,f,8,130,1,30
2,2021-07-12,f,9,50,1,30
2,2021-07-13,f,9,30,1,30
2,2022-07-11,t,NULL,60,1,30
3,2021-07-12,t,NULL,40,1,30
3,2022-07-11,t,NULL,90,1,30
4,2021-07-12,t,NULL,70,1,30"""


def calendar_rows(spark):
    rows = []
    for line in CALENDAR_CSV.splitlines():
        lid, day, avail, res, price, lo, hi = line.split(",")
        rows.append((int(lid), D.fromisoformat(day), avail, res, float(price), int(lo), int(hi),
                     TS(2022, 1, 1)))
    return spark.createDataFrame(rows, CALENDAR_SCHEMA)


@pytest.fixture(scope="module")
def built(spark):
    clean = R.listings_clean(listings_rows(spark))
    cal = R.calendar_daily(R.calendar_clean(calendar_rows(spark)))
    hist = R.amenity_history(R.amenity_changes_staged(changes_rows(spark)))
    std = R.amenities_standardized(R.amenities_long(hist))
    versions = R.amenity_versions(hist)
    core = R.listing_daily_mart_core(cal, clean, versions)
    wide = R.amenities_wide(std)
    verif = R.verifications_wide(R.verifications_long(clean))
    mart = R.listing_daily_mart(cal, clean, versions, verif, wide)
    return dict(clean=clean, cal=cal, hist=hist, std=std, core=core, wide=wide,
                verif=verif, mart=mart)


def test_history(built):
    rows = {(r.listing_id, r.valid_from): r for r in built["hist"].collect()}
    assert len(rows) == 4
    first = rows[(1, TS(2021, 7, 1))]
    assert first.valid_to == TS(2021, 7, 13)
    assert first.snapshot_key == "408ff88a9e33633144c9924100e2655d"
    assert {r.valid_to for k, r in rows.items() if k != (1, TS(2021, 7, 1))} == {TS(2022, 7, 11)}


def test_pivots(built):
    wide = built["wide"]
    assert wide.count() == 3
    assert wide.columns[3:] == ["air_conditioning", "cable_tv", "first_aid_kit", "lockbox",
                                "shower_essentials", "smart_tv", "wifi"]
    flags = {r.listing_id: (r.email, r.phone) for r in built["verif"].collect()}
    assert flags == {1: (True, True), 2: (True, False)}


def test_daily_and_mart(built):
    cal = {(r.listing_id, r.calendar_date): r for r in built["cal"].collect()}
    assert len(cal) == 13
    day = cal[(1, D(2021, 7, 15))]
    assert (day.is_available, day.reservation_count, day.reservation_ids, day.nightly_price) == \
        (False, 1, [7], 120.0)
    mart = built["mart"]
    assert mart.count() == 13
    assert len(mart.columns) == 31 + 2 + 7
    four = mart.where(F.col("listing_id") == 4).first()
    assert four.host_id is None and four.wifi is None
    two = mart.where((F.col("listing_id") == 2) & (F.col("calendar_date") == D(2021, 7, 12))).first()
    assert two.shower_essentials is None
    assert mart.where((F.col("listing_id") == 3) & F.col("wifi").isNotNull()).count() == 0


def test_monthly_revenue(built):
    got = [tuple(r) for r in A.monthly_revenue_by_amenity_flag(built["mart"], "air_conditioning").collect()]
    assert got == [
        (D(2021, 7, 1), False, 30.0, 200.0, 15.0),
        (D(2021, 7, 1), True, 120.0, 200.0, 60.0),
        (D(2021, 7, 1), None, 50.0, 200.0, 25.0),
        (D(2022, 7, 1), False, 0.0, 130.0, 0.0),
        (D(2022, 7, 1), True, 130.0, 130.0, 100.0),
        (D(2022, 7, 1), None, 0.0, 130.0, 0.0),
    ]


def test_price_change_and_longest_stay(built):
    assert [tuple(r) for r in A.avg_price_change_by_neighborhood(built["core"]).collect()] == \
        [("Back Bay", 20.0)]
    assert [tuple(r) for r in A.longest_possible_stay(built["mart"], ["lockbox", "first_aid_kit"]).collect()] == \
        [(1, D(2021, 7, 12), D(2021, 7, 14), 3, 2, 2)]


def test_small_text_cases(spark):
    df = spark.createDataFrame(
        [("   ", "\ta", " 42 ", "$1,250.00", "1.5 shared baths", "us"),
         ("x", "y", "NULL", "12", None, "A, B, US"),
         ("x", "y", "", "abc", "Half-bath", "A, B, C, D")],
        "a string, b string, r string, p string, bath string, loc string")
    city, state, country = split_location("loc")
    got = df.select(clean_string("a"), clean_string("b"), sentinel_to_int("r"), parse_currency("p"),
                    extract_number("bath"), city, state, country).collect()
    assert tuple(got[0]) == (None, " a", 42, 1250.0, 1.5, None, None, "United States")
    assert tuple(got[1])[2:] == (None, 12.0, None, "A", "B", "US")
    assert tuple(got[2])[2:] == (None, None, None, None, None, None)


def test_json_lists_are_strict(spark):
    df = spark.createDataFrame([('["a", "b\\u2019"]',), ("[1, \"b\"]",), ('["a", null]',),
                                ("['a']",), ('["a"',), ("[]",), (" [ \"x\" ] ",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_json_list("t")).collect()]
    assert got == [["a", "b’"], None, None, None, None, [], ["x"], None]


def test_flag_names():
    assert flag_name("washer / dryer") == "washer___dryer"
    assert flag_name("bed & bath") == "bed_and_bath"
    assert flag_name("children’s books") == "childrens_books"


def test_standardize_rules(spark):
    df = spark.createDataFrame([("hdtv with hbo",), ("hdtv with premium cable",),
                                ("portable air conditioner",), ("hdtv with netflix, standard cable",)],
                               "amenity string")
    got = sorted(r.amenity for r in R.amenities_standardized(df).collect())
    assert got == sorted(["smart tv", "hdtv with premium cable", "shower essentials",
                          "smart tv", "cable tv"])


def test_intervals_and_gap_day(spark):
    changes = spark.createDataFrame([(1, TS(2024, 1, 1)), (1, TS(2024, 1, 10, 15))],
                                    "k long, ts timestamp_ntz")
    hist = validity_intervals(changes, "k", "ts", as_of=D(2024, 2, 1))
    days = spark.createDataFrame([(1, D(2024, 1, 9)), (1, D(2024, 1, 10)), (1, D(2024, 1, 11))],
                                 "k long, d date")
    got = {r.d: r.valid_from for r in point_in_time_join(days, hist, "k", "d").collect()}
    assert got == {D(2024, 1, 9): TS(2024, 1, 1), D(2024, 1, 10): None,
                   D(2024, 1, 11): TS(2024, 1, 10, 15)}


def test_runs(spark):
    days = [D(2024, 1, d) for d in (1, 2, 3, 6, 7, 8)]
    df = spark.createDataFrame([(1, d) for d in days], "k long, d date")
    runs = sorted((r.run_start, r.run_days) for r in consecutive_runs(df, "k", "d").collect())
    assert runs == [(D(2024, 1, 1), 3), (D(2024, 1, 6), 3)]
