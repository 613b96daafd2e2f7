"""Operators against brute-force versions on small made-up inputs, with a hot
key holding most rows, ties, NULL groups and inverted intervals."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nightledger.operators.metrics import rank_by_value, share_of_total, top_n_per_group
from nightledger.operators.reshape import pivot_flags
from nightledger.operators.temporal import neighbor_values, point_in_time_join
from tests.conftest import normalize_rows


def test_rank_by_value_matches_window_rank(spark):
    rnd = random.Random(7)
    rows = [("hot" if i % 10 < 7 else rnd.choice(["a", "b", None]), float(rnd.randint(0, 40)))
            for i in range(3000)]
    rows += [("a", None), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = rank_by_value(df, ["g"], "v").where(F.col("v").isNotNull())
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = df.where(F.col("v").isNotNull()).withColumn("rank", F.rank().over(w).cast("int"))
    assert normalize_rows(got.collect()) == normalize_rows(want.collect())
    nulls = rank_by_value(df, ["g"], "v").where(F.col("v").isNull()).collect()
    assert {r["rank"] for r in nulls} == {1}
    up = rank_by_value(df.where(F.col("v").isNotNull()), [], "v", descending=False)
    want_up = df.where(F.col("v").isNotNull()).withColumn(
        "rank", F.rank().over(Window.orderBy("v")).cast("int"))
    assert normalize_rows(up.collect()) == normalize_rows(want_up.collect())


def test_neighbor_values_match_lead_and_lag(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(2000):
        key = 1 if i % 4 else rnd.randint(2, 20)
        rows.append((key, base + dt.timedelta(minutes=37 * i + rnd.randint(0, 30)), i))
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, v long")
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select("k", "ts", "v", F.lead("v").over(w).alias("next_v"),
                     F.lag("v").over(w).alias("prev_v"))
    nxt = neighbor_values(df, ["k"], ["ts"], ["v"], "next")
    both = neighbor_values(nxt, ["k"], ["ts"], ["v"], "prev")
    assert normalize_rows(both.collect()) == normalize_rows(want.collect())


def test_point_in_time_join_matches_range_join(spark):
    rnd = random.Random(5)
    hist = []
    for k in range(1, 6):
        t = dt.datetime(2021, 1, 1)
        for _ in range(8):
            start = t + dt.timedelta(days=rnd.randint(0, 70), hours=rnd.choice([0, 0, 15]))
            end = start + dt.timedelta(days=rnd.randint(-3, 90))
            hist.append((k, start, end, f"{k}-{start}"))
            t = start
    days = [(k, dt.date(2021, 1, 1) + dt.timedelta(days=d)) for k in range(1, 7) for d in range(0, 400, 3)]
    h = spark.createDataFrame(hist, "k long, valid_from timestamp_ntz, valid_to timestamp_ntz, tag string")
    f = spark.createDataFrame(days, "k long, d date")
    got = point_in_time_join(f, h, "k", "d")
    at = F.col("d").cast("timestamp_ntz")
    hh = h.withColumnRenamed("k", "hk")
    want = f.join(hh, (f["k"] == hh["hk"]) & (hh["valid_from"] <= at) & (at <= hh["valid_to"]),
                  "left").select("k", "d", "valid_from", "valid_to", "tag")
    assert normalize_rows(got.collect()) == normalize_rows(want.collect())


def test_pivot_flags_null_false_and_collisions(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "c"), (2, "c"), (3, None)], "k long, v string")
    got = {r.k: (r.a_b, r.c) for r in pivot_flags(df, ["k"], "v").collect()}
    assert got == {1: (True, True), 2: (False, True), 3: (None, None)}
    clash = spark.createDataFrame([(1, "a b"), (1, "a-b")], "k long, v string")
    assert pivot_flags(clash.where("v = 'a-b'").union(clash.limit(0)), ["k"], "v", values=["a b", "a-b"]).first().a_b
    assert pivot_flags(clash, ["k"], "v").columns == ["k", "a_b"]
    with pytest.raises(ValueError):
        pivot_flags(clash, ["k"], "v", reserved=["a_b"])


def test_share_and_top_n(spark):
    df = spark.createDataFrame([("m", 1.0), ("m", 3.0), (None, 0.0), (None, 0.0)], "p string, v double")
    rows = {(r.p, r.v): (r.total, r.pct) for r in
            share_of_total(df, ["p"], "v", "total", "pct").collect()}
    assert rows[("m", 3.0)] == (4.0, 75.0)
    assert rows[(None, 0.0)] == (0.0, None)
    top = top_n_per_group(spark.range(100).withColumn("g", F.col("id") % 3), ["g"],
                          [F.col("id").desc()], 2)
    assert sorted(r.id for r in top.collect()) == [94, 95, 96, 97, 98, 99]


def test_history_versions_never_overlap_so_day_amenities_are_distinct(spark):
    import os

    from nightledger.plans import jobs
    from tests.conftest import data_dir
    base = data_dir()
    for sub in ("sf0.01", "odd"):
        if not os.path.isdir(f"{base}/{sub}"):
            continue
        p = jobs.Pipeline(spark, f"{base}/{sub}")
        merged = p.listing_day_amenities
        from nightledger.plans.rentals import listing_day_amenities
        safe = listing_day_amenities(p.calendar_daily, p.amenities_standardized,
                                     merge_overlaps=True)
        assert merged.count() == merged.distinct().count() == safe.count()


def test_neighbor_values_with_null_order_values_across_days(spark):
    # Made-up rows: ties on the timestamp broken by a text column that may be NULL.
    base = dt.datetime(2024, 1, 1)
    rows = [(1, base, None, 1), (1, base, "b", 2), (1, base + dt.timedelta(days=1), "a", 3),
            (1, base + dt.timedelta(days=1), None, 4), (1, base + dt.timedelta(days=3), "c", 5)]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, t string, v long")
    w = Window.partitionBy("k").orderBy(F.col("ts").asc(), F.col("t").asc_nulls_last())
    want = df.select("k", "ts", "t", "v", F.lag("v").over(w).alias("prev_v"),
                     F.lead("v").over(w).alias("next_v"))
    got = neighbor_values(neighbor_values(df, ["k"], ["ts", "t"], ["v"], "next"),
                          ["k"], ["ts", "t"], ["v"], "prev")
    assert normalize_rows(got.select(*want.columns).collect()) == normalize_rows(want.collect())
