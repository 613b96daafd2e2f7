"""Business analyses over the daily mart and the daily calendar.

Revenue conventions shared by every analysis: a listing-day is reserved when
its reservation_count > 0; its revenue is the nightly price when reserved and
0 otherwise, a NULL price adding nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.text import flag_column_name
from nightledger.operators.metrics import (
    first_per_group,
    percent,
    rank_by_value,
    share_of_total,
    top_n_per_group,
)
from nightledger.operators.reshape import spread
from nightledger.operators.temporal import consecutive_runs, neighbor_values, point_in_time_join

Q2_START = dt.date(2021, 7, 12)
Q2_END = dt.date(2022, 7, 11)


def is_reserved():
    return F.col("reservation_count") > 0


def day_revenue():
    """Revenue of one listing-day (NULL only for a reserved day with no price)."""
    return F.when(is_reserved(), F.col("nightly_price")).otherwise(F.lit(0.0))


def priced_revenue():
    """Revenue of one listing-day, 0 for a reserved day with no price."""
    return F.coalesce(day_revenue(), F.lit(0.0))


def month_of(c: str):
    return F.trunc(F.col(c), "month")


def _d(value) -> F.Column:
    return F.lit(str(value)).cast("date")


# ----------------------------------------------------------- mart analyses

def monthly_revenue_by_amenity_flag(mart: DataFrame, flag: str) -> DataFrame:
    """Monthly revenue split by an amenity flag of the mart.

    Groups are true, false and NULL (no version matched); each row also gets
    the month's total and its share of it, rounded to 2 places.
    """
    grouped = (mart.groupBy(month_of("calendar_date").alias("revenue_month"), F.col(flag))
               .agg(F.sum(day_revenue()).alias("total_revenue")))
    shared = share_of_total(grouped, ["revenue_month"], "total_revenue",
                            "monthly_total_revenue", "perc_monthly_total_rev")
    return (shared.select("revenue_month", flag, "total_revenue", "monthly_total_revenue",
                          "perc_monthly_total_rev")
            .orderBy(F.col("revenue_month").asc_nulls_last(), F.col(flag).asc_nulls_last()))


def avg_price_change_by_neighborhood(core: DataFrame, start=Q2_START, end=Q2_END) -> DataFrame:
    """Mean per-listing nightly price change between two dates, per neighborhood.

    Rows on the start date pair with rows on the end date of the same listing
    and the same (non-NULL) neighborhood; every pair counts.
    """
    cols = ["listing_id", "host_neighborhood"]
    s = (core.where(F.col("calendar_date") == _d(start))
             .select(*cols, F.col("nightly_price").alias("start_price")))
    e = (core.where(F.col("calendar_date") == _d(end))
             .select(*cols, F.col("nightly_price").alias("end_price")))
    pairs = s.join(e, cols, "inner")
    return (pairs.groupBy("host_neighborhood")
            .agg(F.avg(F.col("end_price") - F.col("start_price")).alias("avg_price_change"))
            .orderBy(F.col("host_neighborhood").asc_nulls_last()))


def longest_possible_stay(mart: DataFrame, required: Sequence[str]) -> DataFrame:
    """Per listing, its best run of available, equipped days capped by maximum nights.

    Qualifying days are available and have every required amenity, named by the
    mart's flag columns, in the version valid that day. Runs of consecutive such days are scored by
    min(run length, first day's maximum nights); the highest score wins per
    listing, ties going to the earliest run.
    """
    ok = F.col("is_available")
    for flag in required:
        ok = ok & F.col(flag)
    runs = consecutive_runs(mart.where(ok), "listing_id", "calendar_date", ["maximum_nights"])
    scored = runs.select(
        "listing_id",
        F.col("run_start").alias("available_from"),
        F.col("run_end").alias("available_to"),
        F.col("run_days").alias("available_days"),
        "maximum_nights",
        F.least(F.col("run_days"), F.col("maximum_nights").cast("long"))
         .alias("longest_possible_stay_days"))
    best = first_per_group(scored, ["listing_id"],
                           [F.col("longest_possible_stay_days").desc(),
                            F.col("available_from").asc()])
    return best.orderBy(F.col("longest_possible_stay_days").desc(), F.col("listing_id").asc())


# ------------------------------------------------------- calendar analyses

def listing_neighborhoods(clean: DataFrame) -> DataFrame:
    """Each listing id with each distinct non-NULL neighborhood, or NULL when none."""
    sets = clean.groupBy("listing_id").agg(F.collect_set("host_neighborhood").alias("_n"))
    return sets.select("listing_id", F.explode_outer("_n").alias("host_neighborhood"))


def days_with_neighborhood(daily: DataFrame, clean: DataFrame) -> DataFrame:
    """Daily rows tagged with each neighborhood of their listing (NULL if none)."""
    return daily.join(listing_neighborhoods(clean), "listing_id", "left")


def price_change_by_listing(daily: DataFrame, start=Q2_START, end=Q2_END) -> DataFrame:
    """Per listing present on both dates: both prices, the change and its percentage."""
    s = (daily.where(F.col("calendar_date") == _d(start))
              .select("listing_id", F.col("nightly_price").alias("start_price")))
    e = (daily.where(F.col("calendar_date") == _d(end))
              .select("listing_id", F.col("nightly_price").alias("end_price")))
    change = F.col("end_price") - F.col("start_price")
    return (s.join(e, "listing_id", "inner")
            .select("listing_id", "start_price", "end_price", change.alias("price_change"),
                    percent(change, F.col("start_price"), digits=None).alias("price_change_pct")))


def availability_runs(daily: DataFrame) -> DataFrame:
    """Every run of consecutive available days per listing."""
    runs = consecutive_runs(daily.where(F.col("is_available")), "listing_id",
                            "calendar_date", ["maximum_nights"])
    return runs.select(
        "listing_id", "run_start", "run_end", "run_days", "maximum_nights",
        F.least(F.col("run_days"), F.col("maximum_nights").cast("long")).alias("bookable_days"))


def reservation_stays(daily: DataFrame, first_values: Sequence[str] = ()) -> DataFrame:
    """Stays rebuilt from reservation ids on the daily calendar.

    Each of ``first_values`` follows as it is on the stay's first night.
    """
    nights = daily.select("listing_id", "calendar_date", "nightly_price", *first_values,
                          F.explode("reservation_ids").alias("reservation_id"))
    g = spread(nights, "listing_id", "reservation_id").groupBy("listing_id", "reservation_id").agg(
        F.min("calendar_date").alias("first_night"),
        F.max("calendar_date").alias("last_night"),
        F.count(F.lit(1)).alias("nights"),
        F.sum("nightly_price").alias("revenue"),
        *[F.min_by(c, "calendar_date").alias(c) for c in first_values])
    return g.withColumn(
        "contiguous",
        F.col("nights") == F.datediff("last_night", "first_night") + 1)


def min_stay_violations(stays: DataFrame) -> DataFrame:
    """Stays shorter than the minimum nights set on their first night, which the stays must carry."""
    return (stays.where(F.col("nights") < F.col("minimum_nights"))
            .select("listing_id", "reservation_id", "first_night", "nights", "minimum_nights"))


def neighborhood_month_kpis(daily: DataFrame, clean: DataFrame) -> DataFrame:
    """Monthly occupancy, average daily rate and revenue per listed day by neighborhood."""
    rows = days_with_neighborhood(daily, clean)
    g = rows.groupBy(month_of("calendar_date").alias("month"), "host_neighborhood").agg(
        F.count(F.lit(1)).alias("listing_days"),
        F.count_if(is_reserved()).alias("reserved_days"),
        F.sum(priced_revenue()).alias("revenue"))
    return g.select(
        "month", "host_neighborhood", "listing_days", "reserved_days", "revenue",
        (F.col("reserved_days") / F.col("listing_days")).alias("occupancy"),
        F.try_divide(F.col("revenue"), F.nullif(F.col("reserved_days"), F.lit(0)))
         .alias("adr"),
        (F.col("revenue") / F.col("listing_days")).alias("revpar"))


def host_portfolio_summary(daily: DataFrame, clean: DataFrame) -> DataFrame:
    """Per host: listings held, listed and reserved days, revenue, earliest host_since.

    Days are rolled up per listing first, so the host join sees one row per
    listing instead of one per listing-day.
    """
    held = (clean.where(F.col("host_id").isNotNull())
                 .select("host_id", "listing_id").distinct())
    per_listing = daily.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("listing_days"),
        F.count_if(is_reserved()).alias("reserved_days"),
        F.sum(priced_revenue()).alias("revenue"))
    g = (held.join(per_listing, "listing_id", "left")
             .groupBy("host_id").agg(
                 F.count(F.lit(1)).alias("listings"),
                 F.coalesce(F.sum("listing_days"), F.lit(0)).cast("long").alias("listing_days"),
                 F.coalesce(F.sum("reserved_days"), F.lit(0)).cast("long").alias("reserved_days"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
    since = (clean.where(F.col("host_id").isNotNull())
                  .groupBy("host_id").agg(F.min("host_since").alias("host_since")))
    return g.join(since, "host_id", "left").select(
        "host_id", "listings", "listing_days", "reserved_days", "revenue", "host_since")


def weekend_price_premium(daily: DataFrame, clean: DataFrame) -> DataFrame:
    """Average nightly price on Friday/Saturday nights versus other nights."""
    rows = days_with_neighborhood(daily.where(F.col("nightly_price").isNotNull()), clean)
    weekend = F.dayofweek("calendar_date").isin(6, 7)
    g = rows.groupBy("host_neighborhood").agg(
        F.avg(F.when(weekend, F.col("nightly_price"))).alias("weekend_avg"),
        F.avg(F.when(~weekend, F.col("nightly_price"))).alias("weekday_avg"))
    return g.withColumn("premium_pct", percent(F.col("weekend_avg") - F.col("weekday_avg"),
                                               F.col("weekday_avg"), digits=None))


def listing_revenue(daily: DataFrame) -> DataFrame:
    return daily.groupBy("listing_id").agg(F.sum(priced_revenue()).alias("revenue"))


def top_revenue_listings_per_neighborhood(daily: DataFrame, clean: DataFrame,
                                          n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue listings of each neighborhood (ties by id)."""
    nb = (clean.where(F.col("host_neighborhood").isNotNull())
               .select("listing_id", "host_neighborhood").distinct())
    rev = listing_revenue(daily)
    rows = nb.join(rev, "listing_id", "left").select(
        "host_neighborhood", "listing_id", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    top = top_n_per_group(rows, ["host_neighborhood"],
                          [F.col("revenue").desc(), F.col("listing_id").asc()], n)
    return top.select("host_neighborhood", F.col("rank").cast("int"), "listing_id", "revenue")


def neighborhood_price_percentiles(daily: DataFrame, clean: DataFrame) -> DataFrame:
    """Exact quartiles (linear interpolation) of nightly price per neighborhood and month."""
    rows = days_with_neighborhood(daily.where(F.col("nightly_price").isNotNull()), clean)
    g = rows.groupBy(month_of("calendar_date").alias("month"), "host_neighborhood").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col("nightly_price"), [0.25, 0.5, 0.75]).alias("_q"))
    return g.select("month", "host_neighborhood", "n",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"))


def daily_market_summary(daily: DataFrame) -> DataFrame:
    """Per calendar date: listed, available and reserved counts, mean price, revenue."""
    return daily.groupBy("calendar_date").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("is_available")).alias("available"),
        F.count_if(is_reserved()).alias("reserved"),
        F.avg("nightly_price").alias("avg_price"),
        F.sum(priced_revenue()).alias("revenue"))


def listing_revenue_ranking_by_month(daily: DataFrame, clean: DataFrame) -> DataFrame:
    """Each listing's monthly revenue ranked within its neighborhood (ties share a rank).

    The rank is 1 + the listings of the same month and neighborhood with a
    strictly higher revenue, computed without sorting a whole neighborhood
    in one task (see :func:`rank_by_value`).
    """
    monthly = daily.groupBy("listing_id", month_of("calendar_date").alias("month")).agg(
        F.sum(priced_revenue()).alias("revenue"))
    rows = monthly.join(listing_neighborhoods(clean), "listing_id", "left").select(
        "month", "host_neighborhood", "listing_id", "revenue")
    return rank_by_value(rows, ["month", "host_neighborhood"], "revenue")


def stay_limit_changes(daily: DataFrame) -> DataFrame:
    """Days on which a listing's (minimum, maximum) nights differ from the day before."""
    w = Window.partitionBy("listing_id").orderBy("calendar_date")
    prev_min = F.lag("minimum_nights").over(w)
    prev_max = F.lag("maximum_nights").over(w)
    first = F.row_number().over(w) == 1
    rows = daily.select("listing_id", "calendar_date",
                        prev_min.alias("prev_minimum_nights"),
                        prev_max.alias("prev_maximum_nights"),
                        "minimum_nights", "maximum_nights", first.alias("_first"))
    changed = (~F.col("prev_minimum_nights").eqNullSafe(F.col("minimum_nights"))
               | ~F.col("prev_maximum_nights").eqNullSafe(F.col("maximum_nights")))
    return rows.where(~F.col("_first") & changed).drop("_first")


def calendar_coverage_gaps(daily: DataFrame) -> DataFrame:
    """Per listing, its calendar span and the days missing inside it."""
    g = daily.groupBy("listing_id").agg(
        F.min("calendar_date").alias("first_date"),
        F.max("calendar_date").alias("last_date"),
        F.count(F.lit(1)).alias("present_days"))
    return g.withColumn(
        "missing_days",
        (F.datediff("last_date", "first_date") + 1 - F.col("present_days")).cast("long"))


def approx_price_quantiles(daily: DataFrame, clean: DataFrame,
                           accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of nightly price per neighborhood, approximately.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges
    sketches map-side; with accuracy 10,000 the rank error is at most n/10,000.
    """
    rows = days_with_neighborhood(daily.where(F.col("nightly_price").isNotNull()), clean)
    g = rows.groupBy("host_neighborhood").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("nightly_price", [0.5, 0.9], accuracy).alias("_q"))
    return g.select("host_neighborhood", "n", F.col("_q")[0].alias("p50_est"),
                    F.col("_q")[1].alias("p90_est"))


def approx_distinct_reservations_by_month(clean_calendar: DataFrame,
                                          rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reservation ids per month (HyperLogLog++ sketch)."""
    return (clean_calendar.where(F.col("reservation_id").isNotNull())
            .groupBy(month_of("calendar_date").alias("month"))
            .agg(F.approx_count_distinct("reservation_id", rsd).cast("double")
                 .alias("reservations_est")))


def monthly_revenue_by_amenity(daily: DataFrame, standardized: DataFrame) -> DataFrame:
    """For each amenity and month: revenue of the days that have it and its share.

    Days are summed per amenity version and month before they meet the amenities.
    """
    days = daily.select("listing_id", "calendar_date", "reservation_count", "nightly_price")
    totals = days.groupBy(month_of("calendar_date").alias("revenue_month")).agg(
        F.sum(priced_revenue()).alias("month_revenue"))
    version = ["listing_id", "valid_from", "valid_to"]
    amenities = standardized.where(F.col("amenity").isNotNull()).select(*version, "amenity").distinct()
    sums = (point_in_time_join(days, amenities.select(*version).distinct(), "listing_id", "calendar_date",
                               how="inner", bucket_name="revenue_month")
            .groupBy(*version, "revenue_month").agg(
                F.sum(priced_revenue()).alias("_revenue"), F.count_if(is_reserved()).alias("_reserved")))
    g = sums.join(amenities, version).groupBy("revenue_month", "amenity").agg(
        F.sum("_revenue").alias("revenue_with"), F.sum("_reserved").alias("reserved_days_with"))
    return (g.join(totals, "revenue_month", "left")
            .select("revenue_month", "amenity", "revenue_with", "reserved_days_with",
                    "month_revenue",
                    percent(F.col("revenue_with"), F.col("month_revenue")).alias("perc_of_month")))


# -------------------------------------------------------- amenity analyses

def amenity_adoption_monthly(standardized: DataFrame, first_month=dt.date(2021, 7, 1),
                             last_month=dt.date(2022, 7, 1)) -> DataFrame:
    """Share of covered listings having each amenity at the start of every month."""
    hist = standardized.select("listing_id", "amenity", "valid_from", "valid_to")
    first_day = F.to_date("valid_from")
    first_day = F.when(F.col("valid_from") == first_day.cast("timestamp_ntz"), first_day) \
        .otherwise(F.date_add(first_day, 1))
    last_day = F.to_date("valid_to")
    # Month starts covered by each row: the months from the first covered day
    # (rounded up to a month start) to the last covered day, clipped to range.
    lo = F.greatest(F.when(F.trunc(first_day, "month") == first_day, first_day)
                    .otherwise(F.add_months(F.trunc(first_day, "month"), 1)), _d(first_month))
    hi = F.least(F.trunc(last_day, "month"), _d(last_month))
    covered = hist.select(
        "listing_id", "amenity",
        F.explode(F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))))
         .alias("month"))
    listings_covered = (covered.select("month", "listing_id").distinct()
                        .groupBy("month").agg(F.count(F.lit(1)).alias("listings_covered")))
    with_amen = (covered.where(F.col("amenity").isNotNull())
                 .select("month", "amenity", "listing_id").distinct()
                 .groupBy("month", "amenity").agg(F.count(F.lit(1)).alias("listings_with")))
    return (with_amen.join(listings_covered, "month", "inner")
            .select("month", "amenity", "listings_with", "listings_covered",
                    (F.col("listings_with") / F.col("listings_covered")).alias("share")))


def amenity_change_diff(history: DataFrame) -> DataFrame:
    """Amenities added and removed by each version relative to the one before it.

    Versions are ordered by valid_from within a listing (ties by valid_to);
    the predecessor is found with a day-bucketed neighbour lookup, so a
    listing with a very long history is not sorted in one task.
    """
    current = F.array_distinct(F.coalesce("amenities_list", F.array().cast("array<string>")))
    rows = history.select("listing_id", "valid_from", "valid_to", current.alias("_set"))
    # Same-bounds versions (several changes at one instant) are ordered by
    # their element text, so every run picks the same order.
    rows = rows.withColumn("_text", F.array_join("_set", "\u0001"))
    rows = neighbor_values(rows, ["listing_id"], ["valid_from", "valid_to", "_text"], ["_set"],
                           "prev", prefix="_prev")
    return rows.where(F.col("_prev_set").isNotNull()).select(
        "listing_id", "valid_from",
        F.array_sort(F.array_except("_set", "_prev_set")).alias("added"),
        F.array_sort(F.array_except("_prev_set", "_set")).alias("removed"))


def listing_amenities_as_of(history: DataFrame, standardized: DataFrame,
                            at=dt.datetime(2022, 1, 1)) -> DataFrame:
    """Each listing's standardized amenity set at one moment."""
    at_ts = F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
    live = (history.where((F.col("valid_from") <= at_ts) & (at_ts <= F.col("valid_to")))
                   .select("listing_id", "valid_from", "valid_to").distinct())
    amen = (standardized.where((F.col("valid_from") <= at_ts) & (at_ts <= F.col("valid_to")))
            .groupBy("listing_id", "valid_from", "valid_to")
            .agg(F.array_sort(F.collect_set("amenity")).alias("amenities")))
    out = live.join(amen, ["listing_id", "valid_from", "valid_to"], "left")
    return out.select("listing_id", "valid_from", "valid_to",
                      F.coalesce("amenities", F.array().cast("array<string>")).alias("amenities"))


def amenity_value_domain(standardized: DataFrame) -> DataFrame:
    """Distinct standardized amenities with flag column, version count and position."""
    g = (standardized.where(F.col("amenity").isNotNull())
         .select("amenity", "listing_id", "valid_from", "valid_to").distinct()
         .groupBy("amenity").agg(F.count(F.lit(1)).alias("versions")))
    # Position in binary string order (Spark compares strings byte-wise),
    # computed without gathering the domain into one partition.
    ranked = rank_by_value(g, [], "amenity", descending=False, rank_name="position")
    return ranked.select("amenity", flag_column_name("amenity").alias("flag_column"),
                         "versions", "position")


# --------------------------------------------------- listing analyses

def verification_coverage_by_neighborhood(clean: DataFrame, verif_long: DataFrame) -> DataFrame:
    """Share of a neighborhood's listings whose hosts use each verification method."""
    nb = listing_neighborhoods(clean)
    listings = nb.groupBy("host_neighborhood").agg(
        F.countDistinct("listing_id").alias("listings"))
    ver = verif_long.select("listing_id", "host_verification").distinct()
    with_ver = (nb.join(ver, "listing_id", "inner")
                .groupBy("host_neighborhood", "host_verification")
                .agg(F.countDistinct("listing_id").alias("listings_with")))
    j = with_ver.join(listings, with_ver["host_neighborhood"].eqNullSafe(
        listings["host_neighborhood"]), "inner")
    return j.select(with_ver["host_neighborhood"], "host_verification", "listings_with",
                    "listings", (F.col("listings_with") / F.col("listings")).alias("share"))


def host_location_breakdown(clean: DataFrame) -> DataFrame:
    """Listings rows by parsed host country and state, with the unparsed ones counted."""
    unparsed = (F.col("host_location").isNotNull() & F.col("host_country").isNull()
                & F.col("host_state").isNull())
    return clean.groupBy("host_country", "host_state").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.count_if(unparsed).alias("unparsed_rows"))


def day_status_by_neighborhood_month(daily: DataFrame, clean: DataFrame) -> DataFrame:
    """Listing-days per month and neighborhood split into reserved, open,
    owner-blocked and unknown days.

    Occupancy counts only reservations; this separates the days a host closed
    without a booking (unavailable, no reservation) from open and unknown
    days, which is what distinguishes low demand from low supply.
    """
    rows = days_with_neighborhood(daily, clean)
    reserved = is_reserved()
    g = rows.groupBy(month_of("calendar_date").alias("month"), "host_neighborhood").agg(
        F.count(F.lit(1)).alias("listing_days"),
        F.count_if(reserved).alias("reserved_days"),
        F.count_if(~reserved & F.col("is_available")).alias("open_days"),
        F.count_if(~reserved & ~F.col("is_available")).alias("blocked_days"),
        F.count_if(~reserved & F.col("is_available").isNull()).alias("unknown_days"))
    return g.withColumn("blocked_share", F.col("blocked_days") / F.col("listing_days"))


def nightly_price_outliers(daily: DataFrame, threshold: float = 5.0,
                           min_spread: float = 0.05) -> DataFrame:
    """Listing-days whose nightly price is far from the listing's usual price.

    Per listing, the median price and the median absolute deviation (MAD)
    are exact aggregates over its days; a day is an outlier when
    |price - median| exceeds ``threshold`` times the spread, the spread being
    the MAD but at least ``min_spread`` times the median (so a listing with a
    constant price does not flag every small change). Placeholder prices such
    as 9999 stand out this way and can be excluded from revenue.
    """
    priced = daily.where(F.col("nightly_price").isNotNull()).select(
        "listing_id", "calendar_date", "nightly_price")
    med = priced.groupBy("listing_id").agg(F.median("nightly_price").alias("median_price"))
    dev = priced.join(med, "listing_id").withColumn(
        "_dev", F.abs(F.col("nightly_price") - F.col("median_price")))
    mad = dev.groupBy("listing_id").agg(F.median("_dev").alias("mad"))
    spread = F.greatest(F.col("mad"), F.lit(min_spread) * F.abs(F.col("median_price")))
    out = dev.join(mad, "listing_id").withColumn(
        "robust_score", F.try_divide(F.col("_dev"), F.nullif(spread, F.lit(0.0))))
    return (out.where(F.col("robust_score") > threshold)
            .select("listing_id", "calendar_date", "nightly_price", "median_price", "mad",
                    "robust_score"))
