"""Data-quality checks of the build.

Each ``check_*`` returns its violating rows (empty is a pass). The quality
report counts the failures of all 53 checks: the per-column rules of each
model run as one aggregate pass over that model, the grouped rules (unique
keys, grain) as one grouped query each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.temporal import neighbor_values
from nightledger.operators.quality import (
    check_accepted_values,
    check_grain,
    check_not_null,
    check_rows,
    check_unique,
    rows_by_key,
)


def check_listing_host_not_null(clean: DataFrame) -> DataFrame:
    return check_not_null(clean, "host_id").select("listing_id")


def check_listing_id_unique(clean: DataFrame) -> DataFrame:
    return check_unique(clean, "listing_id")


def check_snapshot_key_unique(history: DataFrame) -> DataFrame:
    return check_unique(history, "snapshot_key")


def check_calendar_availability_values(calendar: DataFrame) -> DataFrame:
    rows = calendar.where(F.col("listing_id").isNotNull() & F.col("date").isNotNull())
    return check_accepted_values(rows, "available", ["t", "f"])


def check_daily_grain(daily: DataFrame) -> DataFrame:
    return check_grain(daily, ["listing_id", "calendar_date"])


def check_mart_grain(mart: DataFrame) -> DataFrame:
    return check_grain(mart, ["listing_id", "calendar_date"])


def interval_order_rule():
    return F.col("valid_to") < F.col("valid_from")


def check_interval_order(versions: DataFrame) -> DataFrame:
    return check_rows(versions, interval_order_rule()).select(
        "listing_id", "valid_from", "valid_to")


def check_interval_overlap(versions: DataFrame) -> DataFrame:
    """Versions starting on or before the end of the version just before them
    (versions ordered by valid_from, ties by valid_to)."""
    rows = neighbor_values(versions.select("listing_id", "valid_from", "valid_to"),
                           ["listing_id"], ["valid_from", "valid_to"], ["valid_to"], "prev",
                           prefix="previous_")
    return check_rows(rows, F.col("valid_from") <= F.col("previous_valid_to"))


def single_reservation_rule():
    return F.col("reservation_count") > 1


def check_single_reservation(daily: DataFrame) -> DataFrame:
    return check_rows(daily, single_reservation_rule()).select(
        "listing_id", "calendar_date", "reservation_count", "reservation_ids")


def listing_metrics_rule():
    negative = [F.col(c) < 0 for c in ("bedrooms_count", "beds_count", "bathroom_count",
                                       "price", "review_count", "review_scores_rating")]
    rule = F.col("accommodates_count") < 1
    for n in negative:
        rule = rule | n
    return rule


def check_listing_metrics(clean: DataFrame) -> DataFrame:
    return check_rows(clean, listing_metrics_rule()).select(
        "listing_id", "accommodates_count", "bedrooms_count", "beds_count", "bathroom_count",
        "price", "review_count", "review_scores_rating")


def night_limits_rule():
    return ((F.col("minimum_nights") < 0) | (F.col("maximum_nights") < 0)
            | (F.col("minimum_nights") > F.col("maximum_nights")))


def check_night_limits(daily: DataFrame) -> DataFrame:
    return check_rows(daily, night_limits_rule()).select(
        "listing_id", "calendar_date", "minimum_nights", "maximum_nights")


def review_dates_rule():
    return F.col("last_review_date") < F.col("first_review_date")


def check_review_dates(clean: DataFrame) -> DataFrame:
    return check_rows(clean, review_dates_rule()).select(
        "listing_id", "first_review_date", "last_review_date")


# ----------------------------------------------------------- the report

# Rules per model. Those with a job of their own that lists the rows have its name.
NOT_NULL = {
    "listings_clean": ["listing_id", "host_id"],
    "calendar_clean": ["listing_id", "calendar_date", "is_available"],
    "amenity_changes_clean": ["listing_id", "change_at"],
    "amenity_history": ["snapshot_key", "listing_id", "valid_from", "valid_to"],
    "amenities_long": ["listing_id", "amenity", "valid_from", "valid_to"],
    "amenities_standardized": ["listing_id", "amenity", "valid_from", "valid_to"],
    "amenities_wide": ["listing_id", "valid_from", "valid_to"],
    "verifications_long": ["listing_id", "host_id", "host_verification"],
    "verifications_wide": ["listing_id"],
    "listings_enriched": ["listing_id", "host_id"],
    "calendar_daily": ["listing_id", "calendar_date", "is_available", "reservation_count"],
    "listing_daily_mart": ["listing_id", "calendar_date", "is_available", "reservation_count"],
}
ROOM_TYPES = ["entire home/apt", "private room", "shared room", "hotel room"]
UNIQUE = {
    "listings_clean": ["listing_id"],
    "amenity_history": ["snapshot_key"],
    "verifications_wide": ["listing_id"],
    "listings_enriched": ["listing_id"],
}
ROW_RULES = {
    "amenities_wide": {"check_interval_order": interval_order_rule},
    "calendar_daily": {"check_single_reservation": single_reservation_rule,
                       "check_night_limits": night_limits_rule},
    "listings_clean": {"check_listing_metrics": listing_metrics_rule,
                       "check_review_dates": review_dates_rule},
}
GRAIN = {
    "calendar_daily": ("check_daily_grain", ["listing_id", "calendar_date"]),
    "listing_daily_mart": ("check_mart_grain", ["listing_id", "calendar_date"]),
}


def unknown_codes(models: dict[str, DataFrame], listings: DataFrame, calendar: DataFrame) -> list[DataFrame]:
    """Rows per flag column that come from a raw code or room type which the flag can't express.

    Listing-days are counted before they meet the codes, as the grain checks count them, and all of
    them stay in the join, so that one shuffle of each daily model serves both.
    """
    rooms = check_rows(listings.where(F.col("id").isNotNull()), ~F.lower(F.trim("room_type")).isin(ROOM_TYPES))
    codes = check_rows(calendar.where(F.col("listing_id").isNotNull() & F.col("date").isNotNull()),
                       ~F.col("available").isin("t", "f"))
    days = codes.select("listing_id", F.col("date").alias("calendar_date")).distinct()
    found = [("listings_clean", "is_entire_property", rooms), ("listings_clean", "is_private_room", rooms),
             ("calendar_clean", "is_available", codes)]
    counted = [(model, column, rows.agg(F.count(F.lit(1)).alias("failures"))) for model, column, rows in found]
    for model in ("calendar_daily", "listing_daily_mart"):
        _, keys = GRAIN[model]
        rows = rows_by_key(models[model], keys).join(days.withColumn("_coded", F.lit(True)), keys, "left")
        hits = F.sum(F.when(F.col("_coded"), F.col("row_count")))
        counted.append((model, "is_available", rows.agg(F.coalesce(hits, F.lit(0)).alias("failures"))))
    return [failures.select(F.lit(model).alias("model"), F.lit(f"accepted_values_{column}").alias("check_name"), "failures")
            for model, column, failures in counted]


def quality_report(models: dict[str, DataFrame], listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Failure count of each of the 53 checks: (model, check_name, failures).

    ``models`` maps model names to DataFrames (ideally stored tables, so each
    model is read rather than recomputed by every check); ``listings`` and
    ``calendar`` are the raw tables, which still hold the codes behind flags.
    """
    parts = unknown_codes(models, listings, calendar)
    for model in NOT_NULL:
        df = models[model]
        rules = {f"not_null_{c}": F.col(c).isNull() for c in NOT_NULL[model]}
        for name, rule in ROW_RULES.get(model, {}).items():
            rules[name] = rule()
        aggs = [F.count_if(F.coalesce(r, F.lit(False))).alias(n) for n, r in rules.items()]
        stack = ", ".join(f"'{n}', `{n}`" for n in rules)
        parts.append(df.agg(*aggs).selectExpr(
            f"'{model}' AS model", f"stack({len(rules)}, {stack}) AS (check_name, failures)"))
        for c in UNIQUE.get(model, []):
            parts.append(check_unique(df, c).agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(model).alias("model"),
                                 F.lit(f"unique_{c}").alias("check_name"), "failures"))
        if model in GRAIN:
            name, keys = GRAIN[model]
            parts.append(check_grain(df, keys).agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(model).alias("model"), F.lit(name).alias("check_name"),
                                 "failures"))
    overlap = check_interval_overlap(models["amenities_wide"]).agg(
        F.count(F.lit(1)).alias("failures")).select(
        F.lit("amenities_wide").alias("model"),
        F.lit("check_interval_overlap").alias("check_name"), "failures")
    parts.append(overlap)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "check_name", F.col("failures").cast("long").alias("failures"))
