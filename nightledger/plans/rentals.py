"""The rental listings mart, model by model.

Every function takes DataFrames and returns a DataFrame; nothing runs until
an action. Raw tables -> staging (clean and type) -> amenity history and the
daily calendar rollup -> pivots -> the daily mart with one row per listing and
calendar day, joined to the listing and the amenity version valid that day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import (
    clean_string,
    decode_flag,
    extract_number,
    flag_column_name,
    is_json_string_array,
    keyword_flag,
    parse_currency,
    parse_json_list,
    sentinel_to_int,
    split_location,
    surrogate_key,
)
from nightledger.operators.reshape import (
    Rule,
    explode_distinct,
    free_name,
    pivot_flags,
    spread,
    standardize_values,
)
from nightledger.operators.spans import DEALT, Spans
from nightledger.operators.temporal import point_in_time_join, validity_intervals

# Default as-of date closing the last amenity version of each listing.
DEFAULT_AS_OF = dt.date(2022, 7, 11)

# Streaming services that make an HDTV a smart TV.
STREAMING = ("netflix", "hbo", "amazon prime")

# Amenity standardization rules, first match wins. Values are already
# lower-case. Rule 1 emits two canonical values.
AMENITY_RULES: tuple[Rule, ...] = (
    Rule((("hdtv",), STREAMING, ("cable",)), ("smart tv", "cable tv")),
    Rule((("hdtv",), STREAMING), ("smart tv",)),
    Rule((("standard cable",),), ("cable tv",)),
    Rule((("body soap", "conditioner", "shampoo", "shower gel"),), ("shower essentials",)),
    Rule((("baking sheet",),), ("cooking basics",)),
    Rule((("coffee machine",),), ("coffee maker",)),
)

CALENDAR_COLUMNS = ["listing_id", "calendar_date", "is_available", "reservation_count",
                    "reservation_ids", "nightly_price", "minimum_nights", "maximum_nights"]

LISTING_COLUMNS = ["listing_name", "host_id", "host_name", "host_since", "host_location",
                   "host_city", "host_state", "host_country", "host_neighborhood",
                   "property_type", "is_entire_property", "is_private_room",
                   "accommodates_count", "bathroom_count", "bedrooms_count", "beds_count",
                   "listing_price", "review_count", "first_review_date", "last_review_date",
                   "review_scores_rating"]

VALIDITY_COLUMNS = ["amenities_valid_from", "amenities_valid_to"]

# The mart's 31 fixed columns, in order.
MART_FIXED_COLUMNS = CALENDAR_COLUMNS + LISTING_COLUMNS + VALIDITY_COLUMNS


# --------------------------------------------------------------------- staging

def listings_clean(listings: DataFrame) -> DataFrame:
    """Clean and type raw listings; rows without an id are dropped, repeats kept."""
    city, state, country = split_location("host_location")
    return listings.where(F.col("id").isNotNull()).select(
        F.col("id").alias("listing_id"),
        clean_string("name").alias("listing_name"),
        F.col("host_id"),
        clean_string("host_name").alias("host_name"),
        F.to_date("host_since").alias("host_since"),
        clean_string("host_location").alias("host_location"),
        city.alias("host_city"),
        state.alias("host_state"),
        country.alias("host_country"),
        clean_string("neighborhood").alias("host_neighborhood"),
        clean_string("property_type").alias("property_type"),
        keyword_flag("room_type", "ENTIRE").alias("is_entire_property"),
        keyword_flag("room_type", "PRIVATE").alias("is_private_room"),
        F.col("accommodates").alias("accommodates_count"),
        extract_number("bathrooms_text").alias("bathroom_count"),
        F.col("bedrooms").alias("bedrooms_count"),
        F.col("beds").alias("beds_count"),
        parse_currency("price").alias("price"),
        F.col("number_of_reviews").alias("review_count"),
        F.col("first_review").alias("first_review_date"),
        F.col("last_review").alias("last_review_date"),
        F.col("review_scores_rating"),
        parse_json_list("host_verifications").alias("host_verifications_list"),
    )


def calendar_clean(calendar: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type raw calendar rows; rows without listing or date are dropped, repeats kept.

    Raw columns named in ``keep`` follow unchanged.
    """
    return calendar.where(F.col("listing_id").isNotNull() & F.col("date").isNotNull()).select(
        F.col("listing_id"),
        F.col("date").alias("calendar_date"),
        decode_flag("available").alias("is_available"),
        sentinel_to_int("reservation_id").alias("reservation_id"),
        F.col("price").alias("nightly_price"),
        F.col("minimum_nights"),
        F.col("maximum_nights"),
        *keep,
    )


def amenity_text(amenities_col: str = "amenities"):
    """The amenity list text as parsed: cleaned, then lower-cased."""
    return F.lower(clean_string(amenities_col))


def amenity_changes_staged(changes: DataFrame) -> DataFrame:
    """Cleaned change rows that also keep the cleaned text, used to order
    changes recorded at the same instant deterministically."""
    text = amenity_text()
    return (changes.where(F.col("listing_id").isNotNull() & F.col("change_at").isNotNull())
            .select("listing_id", "change_at",
                    F.when(is_json_string_array(text), F.from_json(text, "array<string>"))
                     .alias("amenities_list"),
                    text.alias("amenity_text")))


def amenity_changes_clean(changes: DataFrame) -> DataFrame:
    """Clean and parse the change log into lower-cased amenity lists."""
    return amenity_changes_staged(changes).drop("amenity_text")


def invalid_list_text(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Raw rows whose list text is not a JSON array of strings (quarantine set)."""
    bad_changes = (changes
                   .where(F.col("listing_id").isNotNull() & F.col("change_at").isNotNull()
                          & F.col("amenities").isNotNull())
                   .where(~is_json_string_array(amenity_text()))
                   .select(F.lit("amenity_changes").alias("table_name"),
                           "listing_id", "change_at",
                           F.col("amenities").alias("raw_text")))
    bad_listings = (listings
                    .where(F.col("id").isNotNull() & F.col("host_verifications").isNotNull())
                    .where(~is_json_string_array("host_verifications"))
                    .select(F.lit("listings").alias("table_name"),
                            F.col("id").alias("listing_id"),
                            F.lit(None).cast("timestamp_ntz").alias("change_at"),
                            F.col("host_verifications").alias("raw_text")))
    return bad_changes.unionByName(bad_listings)


# ------------------------------------------------------------ amenity history

def amenity_history(changes_clean: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One version per cleaned change with validity bounds and a surrogate key.

    Changes at the same instant are ordered by their cleaned text when the
    input carries it (see :func:`amenity_changes_staged`), so reruns agree.
    """
    tie = ["amenity_text"] if "amenity_text" in changes_clean.columns else []
    versions = validity_intervals(changes_clean, "listing_id", "change_at", as_of,
                                  tie_break=tie)
    return versions.select(
        surrogate_key("listing_id", "change_at").alias("snapshot_key"),
        "listing_id", "amenities_list", "valid_from", "valid_to")


def amenities_long(history: DataFrame) -> DataFrame:
    """One row per version and distinct amenity; empty or NULL lists give none."""
    return explode_distinct(history, ["listing_id", "valid_from", "valid_to"],
                            "amenities_list", "amenity").select(
        "listing_id", "amenity", "valid_from", "valid_to")


def amenities_standardized(long: DataFrame, rules=AMENITY_RULES) -> DataFrame:
    """Map raw amenity values to canonical ones by the ordered rules."""
    return standardize_values(long, "amenity", rules)


def amenity_versions(history: DataFrame) -> DataFrame:
    """Distinct versions whose amenity list has at least one element."""
    return (history.where(F.size("amenities_list") > 0)
                   .select("listing_id", "valid_from", "valid_to").distinct())


def amenities_wide(standardized: DataFrame, values: list[str] | None = None,
                   reserved: tuple[str, ...] = ()) -> DataFrame:
    """One row per version with one boolean column per standardized amenity."""
    return pivot_flags(standardized, ["listing_id", "valid_from", "valid_to"], "amenity",
                       values=values, reserved=reserved, prefix="amenity_")


# --------------------------------------------------------------- verifications

def verifications_long(clean: DataFrame) -> DataFrame:
    """One row per listing, host and distinct verification method."""
    return explode_distinct(clean, ["listing_id", "host_id"], "host_verifications_list",
                            "host_verification")


def verifications_wide(long: DataFrame, values: list[str] | None = None,
                       reserved: tuple[str, ...] = ()) -> DataFrame:
    """Per listing, one boolean column per verification method."""
    return pivot_flags(long, ["listing_id"], "host_verification", values=values,
                       reserved=reserved, prefix="verification_")


def listings_enriched(clean: DataFrame, verif_wide: DataFrame) -> DataFrame:
    """Listing attributes plus verification flags; the raw list is dropped."""
    flags = [c for c in verif_wide.columns if c != "listing_id"]
    base = clean.drop("host_verifications_list")
    joined = base.join(verif_wide, "listing_id", "left")
    return joined.select(*base.columns, *flags)


# ------------------------------------------------------------------ calendar

def calendar_daily(clean: DataFrame, spans: Spans | None = None) -> DataFrame:
    """One row per listing and date.

    Availability is false if any row says false, else true if any says true;
    reservations are the sorted distinct ids (NULL when none); price and the
    stay limits are each their own column's maximum. All of it is one
    aggregate over rows spread by listing and date, so a task's memory
    stays small however well the rows compress. With ``spans`` the days come
    dealt by them, ready to be joined and stored without another shuffle.
    """
    ids = F.array_sort(F.collect_set("reservation_id"))
    rows = spans.deal_days(clean, "calendar_date") if spans else spread(clean, "listing_id", "calendar_date")
    dealt = DEALT if spans else []
    agg = rows.groupBy(*dealt, "listing_id", "calendar_date").agg(
        F.bool_and("is_available").alias("is_available"),
        ids.alias("_ids"),
        F.max("nightly_price").alias("nightly_price"),
        F.max("minimum_nights").alias("minimum_nights"),
        F.max("maximum_nights").alias("maximum_nights"),
    )
    return agg.select(
        "listing_id", "calendar_date", "is_available",
        F.size("_ids").cast("long").alias("reservation_count"),
        F.when(F.size("_ids") > 0, F.col("_ids")).alias("reservation_ids"),
        "nightly_price", "minimum_nights", "maximum_nights", *dealt)


# ---------------------------------------------------------------------- mart

def listing_block(clean: DataFrame) -> DataFrame:
    """The mart's listing columns, by listing id."""
    return clean.select("listing_id", *[
        F.col("price").alias("listing_price") if c == "listing_price" else F.col(c)
        for c in LISTING_COLUMNS])


def with_versions(days: DataFrame, versions: DataFrame, spans: Spans | None = None) -> DataFrame:
    """Listing-days with the bounds and further columns of every amenity version valid at their midnight."""
    v = (versions.withColumnRenamed("valid_from", "amenities_valid_from")
                 .withColumnRenamed("valid_to", "amenities_valid_to"))
    if spans:
        return spans.join_versions(days, v, "calendar_date", *VALIDITY_COLUMNS)
    return point_in_time_join(days, v, "listing_id", "calendar_date", *VALIDITY_COLUMNS)


def with_listings(days: DataFrame, listings: DataFrame, spans: Spans | None = None,
                  seen: DataFrame | None = None) -> DataFrame:
    """Listing-days with every listings row of their id.

    Without ``spans`` the join is left to Spark: it broadcasts the listing side only when
    its measured size is under the threshold and sort-merges otherwise.
    """
    if spans:
        return spans.join_attributes(days, listings, seen, "calendar_date")
    return days.join(listings, "listing_id", "left")


def listing_daily_mart_core(daily: DataFrame, clean: DataFrame, versions: DataFrame,
                            spans: Spans | None = None, seen: DataFrame | None = None) -> DataFrame:
    """The mart's 31 fixed columns, then any further columns of the versions.

    Each listing-day joins every listings row of its id (left, on the key) and
    every amenity version valid at its midnight (left, point in time), so
    repeated listings or overlapping versions repeat a day and a day with
    neither keeps NULLs. The dimension join comes last, so that no join sorts
    days with their listings' texts. For a mart to be stored, give days dealt
    by ``spans`` and in ``seen`` their listings and dates: no join then shuffles days.
    """
    flags = [c for c in versions.columns if c not in ("listing_id", "valid_from", "valid_to")]
    joined = with_listings(with_versions(daily, versions, spans), listing_block(clean), spans, seen)
    return joined.select(*MART_FIXED_COLUMNS, *flags)


def listing_day_amenities(daily: DataFrame, standardized: DataFrame,
                          merge_overlaps: bool = False) -> DataFrame:
    """Long form of the mart's amenity flags: amenities each listing-day has.

    Each version's amenities are first folded into one set (with the flag
    name computed once per element), so the point-in-time join pairs a day
    with one set rather than with every amenity row, and the set is exploded
    only at the end.

    Versions built by :func:`amenity_history` never overlap: each ends one day
    before the next change and tied changes end before they start. A day
    therefore meets at most one set and its amenities are already distinct.
    For history from elsewhere pass ``merge_overlaps=True``: the sets of a
    day's versions are then merged in a grouping that reuses the join's
    (listing, month) partitioning.
    """
    sets = (standardized.where(F.col("amenity").isNotNull())
            .select("listing_id", "valid_from", "valid_to",
                    F.struct(F.col("amenity"), flag_column_name("amenity").alias("flag_column"))
                    .alias("_a"))
            .groupBy("listing_id", "valid_from", "valid_to")
            .agg(F.collect_set("_a").alias("amenities")))
    days = daily.select("listing_id", "calendar_date")
    joined = point_in_time_join(days, sets, "listing_id", "calendar_date", how="inner",
                                bucket_name="_month")
    if merge_overlaps:
        joined = joined.groupBy("listing_id", "_month", "calendar_date").agg(
            F.array_distinct(F.flatten(F.collect_list("amenities"))).alias("amenities"))
    return (joined.select("listing_id", "calendar_date", F.explode("amenities").alias("_a"))
            .select("listing_id", "calendar_date", "_a.amenity", "_a.flag_column"))


def version_amenity_flags(standardized: DataFrame, amenities: dict[str, str]) -> DataFrame:
    """Per version, a boolean per named amenity (true when the version has it)."""
    return standardized.groupBy("listing_id", "valid_from", "valid_to").agg(*[
        F.bool_or(F.col("amenity") == F.lit(value)).alias(name)
        for name, value in amenities.items()])


def listing_daily_mart(daily: DataFrame, clean: DataFrame, versions: DataFrame,
                       verif_wide: DataFrame, amen_wide: DataFrame,
                       spans: Spans | None = None, seen: DataFrame | None = None) -> DataFrame:
    """The full mart: fixed columns, verification and amenity flags.

    Column order: calendar block, listing block, verification flags (sorted),
    validity bounds, amenity flags (sorted). Flags ride on the small sides
    before they meet the day-level rows: verification flags join the listing
    rows (one flag row per listing id, so no fan-out) and amenity flags are
    one array of the versions used by the point-in-time join. The day-level
    rows therefore meet only the two joins the fixed columns need, and get
    their listings' texts in the last one; ``spans`` and ``seen`` are those of
    :func:`listing_daily_mart_core`. Days without a listing or a version keep NULL flags, never false.
    An amenity flag with the name of a verification flag is prefixed ``amenity_``.

    ``versions`` is accepted for symmetry with :func:`listing_daily_mart_core`;
    the pivoted versions in ``amen_wide`` are the same set (versions with at
    least one amenity).
    """
    verif_flags = [c for c in verif_wide.columns if c != "listing_id"]
    taken = [*MART_FIXED_COLUMNS, *verif_flags, *amen_wide.columns]
    amen_wide = amen_wide.withColumnsRenamed({c: free_name(c, taken, "amenity_") for c in verif_flags if c in amen_wide.columns})
    amen_flags = [c for c in amen_wide.columns
                  if c not in ("listing_id", "valid_from", "valid_to")]
    listing_side = listing_block(clean).join(verif_wide, "listing_id", "left")
    versions = amen_wide.select("listing_id", "valid_from", "valid_to", F.array(*amen_flags).alias("_amenity_flags"))
    joined = with_listings(with_versions(daily, versions, spans), listing_side, spans, seen)
    return joined.select(*CALENDAR_COLUMNS, *LISTING_COLUMNS, *verif_flags, *VALIDITY_COLUMNS,
                         *[F.col("_amenity_flags")[i].alias(name) for i, name in enumerate(amen_flags)])
