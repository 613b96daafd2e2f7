"""Every check returns rows on dirty input (made-up rows built here), and the
report counts them; a check that cannot fail proves nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from nightledger.plans import checks as C
from nightledger.plans import diagnostics as D
from nightledger.plans import rentals as R
from nightledger.plans.graph import listing_link_components
from nightledger.sources.raw import AMENITY_CHANGES_SCHEMA, CALENDAR_SCHEMA, LISTINGS_SCHEMA
from tests.conftest import data_dir

D0 = dt.date(2022, 1, 1)
T0 = dt.datetime(2022, 1, 1)


def dirty_listings(spark):
    names = [f.name for f in LISTINGS_SCHEMA.fields]
    base = dict(name=" A  b ", host_id=10, host_name="H", host_since=T0, host_location="US",
                neighborhood="N", property_type="Flat", room_type="private ROOM", accommodates=2,
                bathrooms_text="1 bath", bedrooms=1, beds=1, price="$1,000.00",
                number_of_reviews=1, first_review=D0, last_review=D0,
                review_scores_rating=4.0, host_verifications='["email"]', last_scraped=D0)
    rows = [
        dict(base, id=1),
        dict(base, id=1, price="$5.00"),                                # repeated id
        dict(base, id=2, host_id=None),                                  # missing host
        dict(base, id=3, accommodates=0, bedrooms=-1),                   # impossible metrics
        dict(base, id=4, first_review=D0, last_review=D0 - dt.timedelta(days=3)),
        dict(base, id=5, bathrooms_text="Half-bath", price="call us"),  # unparseable cells
        dict(base, id=6, host_verifications='["email", 1]'),             # not all strings
        dict(base, id=None),
    ]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], LISTINGS_SCHEMA)


def dirty_calendar(spark):
    rows = [
        (1, D0, "t", "NULL", 100.0, 1, 30, T0),
        (1, D0, "f", " 7 ", 120.0, 2, 30, T0),       # conflicting extract
        (1, D0, "f", "8", 120.0, 2, 30, T0),         # second reservation that day
        (2, D0, "T", "", 50.0, 40, 30, T0),          # bad code, minimum above maximum
        (3, D0, "t", "NULL", 50.0, -1, 30, T0),      # negative minimum
        (9, D0, "t", "7", 50.0, 1, 3, T0),           # reservation on a second listing
        (None, D0, "t", "NULL", 1.0, 1, 1, T0),
    ]
    return spark.createDataFrame(rows, CALENDAR_SCHEMA)


def dirty_changes(spark):
    rows = [
        (1, T0, '["Wifi"]', T0),
        (1, T0, '["Wifi", "Oven"]', T0),                              # same instant, other set
        (1, T0 + dt.timedelta(hours=5), '["Oven"]', T0),               # under a day later
        (2, dt.datetime(2023, 1, 1), '["Wifi"]', dt.datetime(2023, 1, 1)),  # after as-of
        (3, T0, '["Wifi", "Ov', T0),                                   # cut off mid-value
    ]
    return spark.createDataFrame(rows, AMENITY_CHANGES_SCHEMA)


def test_each_check_fails_on_dirty_rows(spark):
    lst, cal, chg = dirty_listings(spark), dirty_calendar(spark), dirty_changes(spark)
    clean = R.listings_clean(lst)
    daily = R.calendar_daily(R.calendar_clean(cal))
    hist = R.amenity_history(R.amenity_changes_staged(chg))
    versions = R.amenity_versions(hist)
    core = R.listing_daily_mart_core(daily, clean, versions)
    assert C.check_listing_host_not_null(clean).count() == 1
    assert C.check_listing_id_unique(clean).collect()[0].row_count == 2
    assert C.check_snapshot_key_unique(hist).count() == 1
    assert {r.available for r in C.check_calendar_availability_values(cal).collect()} == {"T"}
    assert C.check_mart_grain(core).count() == 1
    assert C.check_interval_order(versions).count() >= 2
    assert C.check_single_reservation(daily).count() == 1
    assert C.check_listing_metrics(clean).count() == 1
    assert C.check_night_limits(daily).count() == 2
    assert C.check_review_dates(clean).count() == 1
    assert C.check_daily_grain(daily.unionByName(daily)).count() == daily.count()
    overlapping = versions.withColumn("valid_to", F.col("valid_to") + F.expr("INTERVAL 400 DAYS"))
    assert C.check_interval_overlap(overlapping).count() >= 1
    assert D.listing_value_parse_failures(lst).count() == 2
    quarantined = R.invalid_list_text(lst, chg).collect()
    assert sorted(r.table_name for r in quarantined) == ["amenity_changes", "listings"]
    assert D.future_dated_changes(chg).count() == 1
    assert D.reservation_listing_conflicts(R.calendar_clean(cal)).count() == 1
    assert D.changelog_timestamp_ties(R.amenity_changes_clean(chg)).first().distinct_sets == 2


def test_components_match_union_find(spark):
    folder = f"{data_dir()}/sf0.01"
    from nightledger.plans.jobs import Pipeline
    p = Pipeline(spark, folder)
    got = {r.listing_id: (r.component_id, r.component_size)
           for r in listing_link_components(p.listings_clean, p.calendar_clean).collect()}
    # Brute force on the driver: union-find over the (small) test edges.
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    nodes = {r[0] for r in p.listings_clean.select("listing_id").collect()}
    nodes |= {r[0] for r in p.calendar_clean.select("listing_id").collect()}
    for n in nodes:
        find(n)
    for col, df in (("host_id", p.listings_clean), ("reservation_id", p.calendar_clean)):
        first: dict = {}
        for lid, g in df.where(F.col(col).isNotNull()).select("listing_id", col).distinct().collect():
            if g in first:
                union(first[g], lid)
            else:
                first[g] = lid
    sizes: dict[int, int] = {}
    for n in nodes:
        sizes[find(n)] = sizes.get(find(n), 0) + 1
    want = {n: (find(n), sizes[find(n)]) for n in nodes}
    assert got == want


def test_grain_and_codes_are_checked_over_one_shuffle(spark):
    days = spark.createDataFrame([(1, dt.date(2022, 1, 5)), (1, dt.date(2022, 1, 5)), (2, dt.date(2022, 1, 6)), (None, None)],
                                 "listing_id long, calendar_date date")
    raw = spark.createDataFrame([(1, dt.date(2022, 1, 5), "x"), (1, dt.date(2022, 1, 5), "y"), (2, dt.date(2022, 1, 6), "t")],
                                "listing_id long, date date, available string")
    rooms = spark.createDataFrame([(1, "private room")], "id long, room_type string")
    codes = C.unknown_codes({"calendar_daily": days, "listing_daily_mart": days}, rooms, raw)[3]
    both = codes.select("failures").unionAll(C.check_grain(days, ["listing_id", "calendar_date"]).select("row_count"))
    assert sorted(r[0] for r in both.collect()) == [2, 2]
    assert "ReusedExchange" in both._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
