"""Days that are dealt by span meet the same rows as in plain joins, and are shuffled once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from nightledger.operators import spans as S
from nightledger.operators.spans import Spans
from nightledger.operators.temporal import point_in_time_join
from nightledger.plans import rentals as R
from nightledger.plans.jobs import Pipeline
from tests.conftest import data_dir, normalize_rows

DAY, TIME = dt.date, dt.datetime


def shuffles(df) -> int:
    """Number of shuffles between the first table read, which holds the days, and the result."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*()0123456789")) for line in lines]
    at = next(i for i, line in enumerate(lines) if "Scan" in line)
    found, least = 0, depth[at]
    for i in range(at - 1, -1, -1):
        if depth[i] < least:
            least, found = depth[i], found + (" Exchange " in f" {lines[i].lstrip(' :+-')}")
    return found


def test_dealt_joins_equal_plain_ones(spark):
    days = spark.createDataFrame([(k, DAY(2021, 12, 20) + dt.timedelta(days=n), n) for k in (1, 2, 3, -4) for n in range(0, 60, 3)],
                                 "k long, d date, n int")
    versions = spark.createDataFrame([
        (1, TIME(2021, 11, 1), TIME(2022, 1, 3, 5), "a"), (1, TIME(2022, 1, 4, 5), TIME(2022, 2, 1), "b"),
        (2, TIME(2022, 1, 1), TIME(2022, 1, 20), "c"), (2, TIME(2022, 1, 10), TIME(2022, 3, 1), "d"),  # they overlap
        (3, TIME(2022, 1, 9), TIME(2022, 1, 1), "e")], "k long, f timestamp_ntz, t timestamp_ntz, v string")  # ends before it starts
    names = spark.createDataFrame([(1, "x"), (1, "y"), (-4, None), (5, "z")], "k long, name string")
    want = point_in_time_join(days, versions, "k", "d", "f", "t").join(names, "k", "left")
    for parts in (1, 8, 100):
        spans = Spans("k", parts)
        joined = spans.join_versions(spans.deal_days(days, "d"), versions, "d", "f", "t")
        got = spans.join_attributes(joined, names, days, "d").select(*want.columns)
        assert normalize_rows(got.collect()) == normalize_rows(want.collect())


def test_no_task_gets_more_days_than_it_can_sort(spark, monkeypatch):
    monkeypatch.setattr(S, "TASK_DAYS", 300)
    days = spark.range(9600).selectExpr("id DIV 48 AS k", "date_add(date'2022-01-01', int(id % 48)) AS d")
    dealt = Spans.of(days, "k", "d").deal_days(days, "d")
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 9600
    assert max(sizes) <= 1.3 * 300  # keys are dealt by hash


def test_no_task_of_the_full_mart_gets_more_days_than_it_can_sort(spark, monkeypatch):
    monkeypatch.setattr(S, "TASK_DAYS", 3000)
    p = Pipeline(spark, f"{data_dir()}/sf0.001")
    made_up = spark.range(96_000).selectExpr("-id DIV 48 AS listing_id", "date_add(date'2022-01-01', int(id % 48)) AS calendar_date")
    p.calendar_daily = made_up.select(*[c if c in made_up.columns else F.lit(None).cast(kind).alias(c)
                                        for c, kind in p.calendar_daily.dtypes])
    sizes = [r["count"] for r in p.full_mart().groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 96_000
    assert max(sizes) <= 1.3 * 3000


def test_few_days_take_no_more_tasks_than_shuffle_partitions_or_spans(spark):
    days = spark.sql("SELECT 1 AS k, date'2022-01-01' AS d")
    assert Spans.of(days, "k", "d").parts == max(S.SPANS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert Spans.of(days.limit(0), "k", "d").parts == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_stored_mart_shuffles_calendar_rows_once(spark):
    p = Pipeline(spark, f"{data_dir()}/sf0.001")
    assert shuffles(p.calendar_to_store()) == 1
    assert shuffles(p.mart_core_to_store()) == 1


def test_the_full_mart_shuffles_stored_days_once(spark):
    p = Pipeline(spark, f"{data_dir()}/sf0.001")
    day = (1, DAY(2022, 1, 5), True, 0, None, 1.0, 1, 30)
    p.calendar_daily = spark.createDataFrame([day], p.calendar_daily.schema)
    assert shuffles(p.full_mart()) == 1


def test_flags_of_amenity_versions_take_one_shuffle(spark):
    version = [("k", 1, ["wifi", "wifi", "oven"], TIME(2022, 1, 1), TIME(2022, 2, 1))]
    history = spark.createDataFrame(version, "snapshot_key string, listing_id long, amenities_list array<string>, "
                                             "valid_from timestamp_ntz, valid_to timestamp_ntz")
    flags = R.amenities_wide(R.amenities_standardized(R.amenities_long(history)), ["oven", "pool", "wifi"])
    assert shuffles(flags) == 1
    assert [tuple(r)[3:] for r in flags.collect()] == [(True, False, True)]


def test_a_mart_without_a_host_shuffles_stored_days_once(spark):
    p = Pipeline(spark, f"{data_dir()}/sf0.001").without_host(1)
    p.calendar_daily = spark.createDataFrame([(1, DAY(2022, 1, 5), True, 0, None, 1.0, 1, 30)], p.calendar_daily.schema)
    assert shuffles(p.full_mart()) == 1
