"""Diagnostics of the raw exports: what the build drops, folds or cannot place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.text import currency_parse_fails, flag_column_name, sentinel_to_int
from nightledger.operators.temporal import point_in_time_join
from nightledger.plans.rentals import DEFAULT_AS_OF, MART_FIXED_COLUMNS


def _count_rows():
    return F.count(F.lit(1))


def null_key_counts(listings: DataFrame, calendar: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows the build drops for a missing key, per table and key column (one pass each)."""
    def per_table(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        wide = df.agg(_count_rows().alias("total_rows"),
                      *[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
        stack = ", ".join(f"'{k}', `{k}`" for k in keys)
        return wide.selectExpr(f"'{table}' AS table_name",
                               f"stack({len(keys)}, {stack}) AS (column_name, null_rows)",
                               "total_rows")
    return (per_table(listings, "listings", ["id"])
            .unionByName(per_table(calendar, "listing_calendar", ["listing_id", "date"]))
            .unionByName(per_table(changes, "amenity_changes", ["listing_id", "change_at"])))


def listing_value_parse_failures(listings: DataFrame) -> DataFrame:
    """Listing cells whose bathroom text has no digit or whose price is not a number."""
    rows = listings.where(F.col("id").isNotNull())
    bath = (rows.where(F.col("bathrooms_text").isNotNull()
                       & ~F.col("bathrooms_text").rlike("[0-9]"))
            .select(F.col("id").alias("listing_id"),
                    F.lit("bathrooms_text").alias("column_name"),
                    F.col("bathrooms_text").alias("raw_value")))
    price = (rows.where(currency_parse_fails("price"))
             .select(F.col("id").alias("listing_id"), F.lit("price").alias("column_name"),
                     F.col("price").alias("raw_value")))
    return bath.unionByName(price)


def calendar_conflicting_days(clean_calendar: DataFrame) -> DataFrame:
    """Listing-days whose raw rows disagree on availability, price or limits."""
    g = clean_calendar.groupBy("listing_id", "calendar_date").agg(
        _count_rows().alias("row_count"),
        (F.bool_or(F.col("is_available")) & F.bool_or(~F.col("is_available")))
        .alias("_mixed"),
        F.size(F.collect_set("nightly_price")).cast("long").alias("distinct_prices"),
        F.size(F.collect_set("minimum_nights")).cast("long").alias("distinct_minimum_nights"),
        F.size(F.collect_set("maximum_nights")).cast("long").alias("distinct_maximum_nights"))
    g = g.withColumn("mixed_availability", F.coalesce("_mixed", F.lit(False))).drop("_mixed")
    return g.where(F.col("mixed_availability") | (F.col("distinct_prices") > 1)
                   | (F.col("distinct_minimum_nights") > 1)
                   | (F.col("distinct_maximum_nights") > 1)).select(
        "listing_id", "calendar_date", "row_count", "mixed_availability", "distinct_prices",
        "distinct_minimum_nights", "distinct_maximum_nights")


def calendar_orphan_listings(clean_calendar: DataFrame, clean_listings: DataFrame) -> DataFrame:
    """Calendar listing ids with no cleaned listings row, with their calendar extent.

    The calendar is aggregated per id first (map-side), then anti-joined to
    the distinct listing ids.
    """
    per_id = clean_calendar.groupBy("listing_id").agg(
        _count_rows().alias("calendar_rows"),
        F.min("calendar_date").alias("first_date"),
        F.max("calendar_date").alias("last_date"))
    known = clean_listings.select("listing_id").distinct()
    return per_id.join(known, "listing_id", "left_anti")


def amenity_gap_days(daily: DataFrame, history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listing-days inside a listing's history that no version covers."""
    days = daily.select("listing_id", "calendar_date")
    span = history.groupBy("listing_id").agg(F.min("valid_from").alias("_first"))
    in_span = (days.join(span, "listing_id", "inner")
               .where((F.col("calendar_date").cast("timestamp_ntz") >= F.to_date("_first")
                       .cast("timestamp_ntz"))
                      & (F.col("calendar_date") <= F.lit(str(as_of)).cast("date")))
               .select("listing_id", "calendar_date"))
    versions = history.select("listing_id", "valid_from", "valid_to").distinct()
    gaps = point_in_time_join(in_span, versions, "listing_id", "calendar_date", how="left_anti")
    # The next change after a gap day. Starts are first folded per listing and
    # day (the earliest start of the day, and the earliest one after its
    # midnight), so the per-listing time line below holds at most one start
    # row and one gap row per calendar day, however many changes a listing has.
    day = F.to_date("valid_from")
    starts = history.groupBy("listing_id", day.alias("calendar_date")).agg(
        F.min("valid_from").alias("_first"),
        F.min(F.when(F.col("valid_from") > day.cast("timestamp_ntz"), F.col("valid_from")))
        .alias("_after_midnight"))
    same_day = gaps.join(starts, ["listing_id", "calendar_date"], "left").select(
        "listing_id", "calendar_date", F.col("_after_midnight").alias("_same_day"),
        F.lit(1).alias("_kind"), F.lit(None).cast("timestamp_ntz").alias("_first"))
    later_days = starts.select("listing_id", "calendar_date",
                               F.lit(None).cast("timestamp_ntz").alias("_same_day"),
                               F.lit(0).alias("_kind"), "_first")
    # Latest day first, a gap before the start rows of its own day: the last start seen is the next one.
    w = (Window.partitionBy("listing_id").orderBy(F.desc("calendar_date"), F.desc("_kind"))
         .rowsBetween(Window.unboundedPreceding, -1))
    line = same_day.unionByName(later_days).withColumn(
        "_next_day_start", F.last("_first", ignorenulls=True).over(w))
    return line.where(F.col("_kind") == 1).select(
        "listing_id", "calendar_date",
        F.coalesce("_same_day", "_next_day_start").alias("next_change_at"))


def changelog_timestamp_ties(clean_changes: DataFrame) -> DataFrame:
    """Listings with several changes at one instant and how many distinct sets they hold."""
    g = clean_changes.groupBy("listing_id", "change_at").agg(
        _count_rows().alias("row_count"),
        F.size(F.collect_set(F.coalesce(F.to_json("amenities_list"), F.lit("<null>"))))
        .cast("long").alias("distinct_sets"))
    return g.where(F.col("row_count") > 1)


def late_arriving_rows(calendar: DataFrame, changes: DataFrame) -> DataFrame:
    """Late rows per table and event month, with the largest delay in days."""
    cal_event = F.col("date").cast("timestamp_ntz")
    cal = calendar.where(F.col("date").isNotNull()).select(
        F.lit("listing_calendar").alias("table_name"), cal_event.alias("event_time"),
        "extracted_at",
        (F.col("extracted_at") >= cal_event + F.expr("INTERVAL 1 DAY")).alias("late"))
    chg = changes.where(F.col("change_at").isNotNull()).select(
        F.lit("amenity_changes").alias("table_name"), F.col("change_at").alias("event_time"),
        "extracted_at",
        (F.col("extracted_at") > F.col("change_at") + F.expr("INTERVAL 7 DAYS")).alias("late"))
    # Both are without a zone, so their difference doesn't depend on the session's.
    delay_days = F.extract(F.lit("DAY"), F.col("extracted_at") - F.col("event_time")).cast("int")
    return (cal.unionByName(chg)
            .groupBy("table_name", F.trunc(F.to_date("event_time"), "month").alias("event_month"))
            .agg(_count_rows().alias("total_rows"),
                 F.count_if(F.col("late")).alias("late_rows"),
                 F.max(F.when(F.col("late"), delay_days)).alias("max_delay_days")))


def future_dated_changes(changes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw changes dated after the as-of day (their versions end before they start)."""
    cutoff = (F.lit(str(as_of)).cast("date") + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz")
    return (changes.where(F.col("listing_id").isNotNull() & (F.col("change_at") >= cutoff))
            .select("listing_id", "change_at", "extracted_at"))


def pivot_name_collisions(standardized: DataFrame, verif_long: DataFrame,
                          fixed_columns=tuple(MART_FIXED_COLUMNS)) -> DataFrame:
    """Flag column names claimed by two or more values or fixed columns."""
    spark = standardized.sparkSession
    amen = (standardized.where(F.col("amenity").isNotNull()).select("amenity").distinct()
            .select(flag_column_name("amenity").alias("flag_column"),
                    F.concat(F.lit("amenity:"), "amenity").alias("claimant")))
    ver = (verif_long.where(F.col("host_verification").isNotNull())
           .select("host_verification").distinct()
           .select(flag_column_name("host_verification").alias("flag_column"),
                   F.concat(F.lit("verification:"), "host_verification").alias("claimant")))
    fixed = spark.createDataFrame([(c, f"column:{c}") for c in fixed_columns],
                                  "flag_column string, claimant string")
    claims = amen.unionByName(ver).unionByName(fixed)
    g = claims.groupBy("flag_column").agg(F.array_sort(F.collect_set("claimant")).alias("claimants"))
    return g.where(F.size("claimants") > 1)


def reservation_listing_conflicts(clean_calendar: DataFrame) -> DataFrame:
    """Reservation ids seen on more than one listing."""
    pairs = (clean_calendar.where(F.col("reservation_id").isNotNull())
             .select("reservation_id", "listing_id", "calendar_date").distinct())
    g = pairs.groupBy("reservation_id").agg(
        F.array_sort(F.collect_set("listing_id")).alias("listing_ids"),
        _count_rows().alias("days"))
    return g.where(F.size("listing_ids") > 1)


def reservation_lead_time(calendar: DataFrame) -> DataFrame:
    """Per reservation: first extract seen, first night and the lead in days."""
    rows = (calendar.where(F.col("listing_id").isNotNull() & F.col("date").isNotNull())
            .select("listing_id", sentinel_to_int("reservation_id").alias("reservation_id"),
                    "date", "extracted_at")
            .where(F.col("reservation_id").isNotNull()))
    g = rows.groupBy("listing_id", "reservation_id").agg(
        F.min("extracted_at").alias("first_seen"), F.min("date").alias("first_night"))
    return g.withColumn("lead_days",
                        F.datediff("first_night", F.to_date("first_seen")).cast("int"))


def calendar_latest_extract(calendar: DataFrame) -> DataFrame:
    """Per listing-day, the raw values of its most recent extract.

    ``max_by`` over a struct is a plain aggregate with a map-side partial
    step, so the multi-unit listing's many rows per day fold before the shuffle.
    """
    cols = ["available", "reservation_id", "price", "minimum_nights", "maximum_nights",
            "extracted_at"]
    g = (calendar.where(F.col("listing_id").isNotNull() & F.col("date").isNotNull())
         .groupBy("listing_id", "date")
         .agg(F.max_by(F.struct(*cols), F.col("extracted_at")).alias("_r")))
    return g.select("listing_id", "date", *[F.col("_r")[c].alias(c) for c in cols])
