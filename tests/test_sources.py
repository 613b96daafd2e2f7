"""CSV loading and table writing on small made-up exports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightledger.sources.raw import load_csv, with_text_columns, write_csv
from nightledger.sources.tables import publish_view, write_partitioned

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()),
                       T.StructField("price", T.StringType()), T.StructField("day", T.DateType())])


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_cells_with_json_quotes_breaks_and_sentinels_survive(spark):
    folder = _write('id,note,price,day\n'
                    '1,"[""a, b"", ""c""]"," $1,250.00 ",2022-01-01\n'
                    '2,"two\nlines",NULL,\n'
                    '3,"",,2022-01-03\n')
    rows = load_csv(spark, folder, SCHEMA).orderBy("id").collect()
    assert rows[0].note == '["a, b", "c"]' and rows[0].price == " $1,250.00 "
    assert rows[1].note == "two\nlines" and rows[1].price == "NULL" and rows[1].day is None
    assert rows[2].note == "" and rows[2].price is None


def test_round_trip_is_exact(spark):
    df = spark.createDataFrame(
        [(1, ' x "q", y ', "", dt.date(2022, 1, 1)), (2, None, "NULL", None), (2, "a\nb", " 5 ", None)],
        SCHEMA)
    out = write_csv(df, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv")
    back = load_csv(spark, out, SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_header_mismatch_fails(spark):
    folder = _write("id,text,price,day\n1,a,b,2022-01-01\n")
    with pytest.raises(Exception):
        load_csv(spark, folder, SCHEMA).collect()


def test_inferred_and_overridden_types(spark):
    folder = _write("id,note,price,day\n7,a,42,2022-01-01\n")
    inferred = load_csv(spark, folder)
    assert dict(inferred.dtypes)["price"] == "int"
    pinned = with_text_columns(T.StructType([T.StructField("id", T.LongType()),
                                             T.StructField("note", T.StringType()),
                                             T.StructField("price", T.IntegerType()),
                                             T.StructField("day", T.DateType())]), ["price"])
    assert load_csv(spark, folder, pinned).first().price == "42"


def test_partitioned_table_prunes_by_date_and_view_reads_back(spark):
    df = spark.range(60).select((F.col("id") % 7).alias("listing_id"),
                                F.date_add(F.lit(dt.date(2022, 1, 1)), (F.col("id") % 5).cast("int"))
                                .alias("calendar_date"))
    stored = write_partitioned(df, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t",
                               "calendar_date", ["listing_id"])
    assert stored.columns == df.columns
    one_day = stored.where(F.col("calendar_date") == F.lit(dt.date(2022, 1, 2)))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(calendar_date" in plan
    assert one_day.count() == 12
    assert publish_view(stored, "stored_days").count() == 60
    assert spark.sql("SELECT count(*) FROM stored_days").first()[0] == 60


def test_a_week_is_dealt_to_one_task_and_flags_come_back(spark):
    day = F.date_add(F.lit(dt.date(2022, 1, 3)), (F.col("id") % 21).cast("int"))  # a Monday and the three weeks after it
    df = spark.range(210).select("id", day.alias("day"), F.when(F.col("id") % 3 > 0, F.col("id") % 3 == 1).alias("odd"), F.lit("x").alias("text"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = write_partitioned(df, folder, "day", ["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = {}
    for path in stored.inputFiles():
        date, name = path.split("/")[-2:]
        tasks.setdefault(dt.date.fromisoformat(date[4:]).isocalendar().week, set()).add(name[:10])
    assert len(tasks) == 3 and all(len(names) == 1 for names in tasks.values())
    assert stored.dtypes == df.dtypes and sorted(stored.collect(), key=str) == sorted(df.collect(), key=str)


def test_large_exports_are_written_as_several_files(spark):
    out = write_csv(spark.range(1_000_001).coalesce(1), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv")
    assert len([name for name in os.listdir(out) if name.endswith(".csv")]) == 2
