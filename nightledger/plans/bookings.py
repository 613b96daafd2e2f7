"""How bookings came in: known when, corrected how, and what can still be booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.operators.reshape import spread
from nightledger.operators.temporal import neighbor_values
from nightledger.plans.analyses import (
    days_with_neighborhood,
    is_reserved,
    month_of,
    priced_revenue,
    reservation_stays,
)
from nightledger.plans.rentals import amenities_long, amenities_standardized, calendar_clean


def listing_unit_occupancy(units: DataFrame) -> DataFrame:
    """Nights listed and reserved of every unit of a multi-unit listing.

    Rows fold to unit-nights first, so repeated extracts and several
    reservations of one night count once.
    """
    nights = (calendar_clean(units, keep=["unit_id"]).where(F.col("unit_id").isNotNull())
              .groupBy("listing_id", "unit_id", "calendar_date")
              .agg(F.bool_or(F.col("reservation_id").isNotNull()).alias("_reserved")))
    return (nights.groupBy("listing_id", "unit_id")
            .agg(F.count(F.lit(1)).alias("listed_nights"),
                 F.count_if("_reserved").alias("reserved_nights"))
            .withColumn("occupancy", F.col("reserved_nights") / F.col("listed_nights")))


def reservation_revenue_reconciliation(daily: DataFrame) -> DataFrame:
    """Revenue by stay against revenue by day, per listing with a reserved day.

    A day with several reservations counts once in ``day_revenue`` and once per
    stay in ``stay_revenue``; ``double_counted`` is the difference.
    """
    more = F.col("reservation_count") - 1
    by_day = daily.where(is_reserved()).groupBy("listing_id").agg(
        F.sum(priced_revenue()).alias("day_revenue"),
        F.sum(F.coalesce(F.col("nightly_price") * more, F.lit(0.0))).alias("double_counted"),
        F.count_if(more > 0).alias("multi_reservation_days"))
    by_stay = reservation_stays(daily).groupBy("listing_id").agg(F.sum("revenue").alias("_stays"))
    return by_day.join(by_stay, "listing_id", "left").select(
        "listing_id", "day_revenue", F.coalesce("_stays", F.lit(0.0)).alias("stay_revenue"),
        "double_counted", "multi_reservation_days")


def month_close_restatement(calendar: DataFrame) -> DataFrame:
    """Each month's bookings and revenue as known at its close and today.

    A month closes at the first midnight after it; rows extracted later restate
    it. Both states of a listing-day come from one aggregate over its rows.
    """
    rows = calendar_clean(calendar, keep=["extracted_at"])
    close = F.add_months(month_of("calendar_date"), 1).cast("timestamp_ntz")
    rows = rows.withColumn("_early", F.coalesce(F.col("extracted_at") < close, F.lit(False)))
    early = lambda column: F.when(F.col("_early"), F.col(column))
    days = rows.groupBy("listing_id", "calendar_date").agg(
        F.bool_or("_early").alias("_known"),
        F.array_sort(F.collect_set(early("reservation_id"))).alias("_closing_ids"),
        F.max(early("nightly_price")).alias("_closing_price"),
        F.array_sort(F.collect_set("reservation_id")).alias("_final_ids"),
        F.max("nightly_price").alias("_final_price"))
    same = (F.col("_known") & (F.col("_closing_ids") == F.col("_final_ids"))
            & F.col("_closing_price").eqNullSafe(F.col("_final_price")))

    def reserved_days(state: str):
        return F.count_if(F.size(f"_{state}_ids") > 0).alias(f"{state}_reserved_days")

    def revenue(state: str):
        price = F.when(F.size(f"_{state}_ids") > 0, F.col(f"_{state}_price"))
        return F.sum(F.coalesce(price, F.lit(0.0))).alias(f"{state}_revenue")

    return days.groupBy(month_of("calendar_date").alias("month")).agg(
        reserved_days("closing"), reserved_days("final"), revenue("closing"), revenue("final"),
        F.count_if(~same).alias("restated_days"))


def booking_pace_by_stay_month(calendar: DataFrame) -> DataFrame:
    """Nights on the books for each stay month, at the start of every month.

    A booked night counts from its first extract on. Nights fold to one count per
    stay month and month of first extract; only these few counts are windowed.
    """
    nights = (calendar_clean(calendar, keep=["extracted_at"])
              .where(F.col("reservation_id").isNotNull())
              .groupBy("listing_id", "calendar_date", "reservation_id")
              .agg(F.min("extracted_at").alias("_first"), F.max("extracted_at").alias("_last")))
    seen_from = lambda column: F.add_months(F.trunc(column, "month"), 1)
    counts = nights.groupBy(month_of("calendar_date").alias("stay_month"),
                            seen_from("_first").alias("_from")).agg(
        F.count(F.lit(1)).alias("_new"), F.max(seen_from("_last")).alias("_last"))
    stay = Window.partitionBy("stay_month")
    order = stay.orderBy("_from")
    steps = counts.select(
        "stay_month", "_from",
        F.lead("_from").over(order).alias("_next"),
        F.max("_last").over(Window.partitionBy()).alias("_end"),
        F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("nights_on_books"),
        F.sum("_new").over(stay).alias("_all"))
    until = F.coalesce(F.add_months("_next", -1), F.col("_end"))
    return steps.select(
        "stay_month", F.explode(F.sequence("_from", until, F.expr("INTERVAL 1 MONTH"))).alias("as_of"),
        "nights_on_books", (F.col("nights_on_books") / F.col("_all")).alias("share_of_final"))


def bookable_week_supply(daily: DataFrame, clean: DataFrame, nights: int = 7) -> DataFrame:
    """Listings a guest can book for a week, and what it costs, per check-in date and neighborhood.

    A listing counts if it is available on all nights of the stay and the
    check-in day's limits allow its length.
    """
    week = (Window.partitionBy("listing_id").orderBy(F.unix_date("calendar_date"))
            .rangeBetween(0, nights - 1))
    stays = daily.where("is_available").select(
        "listing_id", F.col("calendar_date").alias("check_in"), "minimum_nights", "maximum_nights",
        F.count(F.lit(1)).over(week).alias("_nights"), F.count("nightly_price").over(week).alias("_priced"),
        F.sum("nightly_price").over(week).alias("_price"))
    stays = (stays.where((F.col("_nights") == nights)
                         & (F.coalesce("minimum_nights", F.lit(nights)) <= nights)
                         & (F.coalesce("maximum_nights", F.lit(nights)) >= nights))
             .select("listing_id", "check_in", F.when(F.col("_priced") == nights, F.col("_price")).alias("_price")))
    return days_with_neighborhood(stays, clean).groupBy("check_in", "host_neighborhood").agg(
        F.count(F.lit(1)).alias("bookable_listings"), F.min("_price").alias("lowest_price"),
        F.median("_price").alias("median_price"))


def amenity_addition_lift(changes_clean: DataFrame, daily: DataFrame, days: int = 28) -> DataFrame:
    """Occupancy against the market before and after listings added an amenity.

    Each change with additions asks for its days by date, so the calendar is
    joined on (listing, date), and sums per change are spread over its amenities.
    A change asks for many days, which Spark's size estimates don't know, so
    these joins are merges: a broadcast would bring all asked days to the driver.
    Only the market, one row per date, is broadcast.
    """
    instants = changes_clean.select("listing_id", "amenities_list", F.col("change_at").alias("valid_from"),
                                    F.col("change_at").alias("valid_to"))
    states = (amenities_standardized(amenities_long(instants)).groupBy("listing_id", "valid_from")
              .agg(F.collect_set("amenity").alias("_set")))
    added = (neighbor_values(states, ["listing_id"], ["valid_from"], ["_set"], "prev", prefix="_before")
             .select("listing_id", F.to_date("valid_from").alias("_day"),
                     F.array_except("_set", "_before_set").alias("_added"))
             .where(F.size("_added") > 0))

    reserved = is_reserved().cast("double")
    market = daily.groupBy("calendar_date").agg(F.avg(reserved).alias("_market"))
    excess = (daily.select("listing_id", "calendar_date", reserved.alias("_reserved"))
              .join(F.broadcast(market), "calendar_date")
              .select("listing_id", "calendar_date", (F.col("_reserved") - F.col("_market")).alias("_excess")))
    offsets = F.array(*[F.lit(x) for x in range(-days, days + 1) if x])
    asked = (added.select("listing_id", "_day").distinct()
             .select("listing_id", "_day", F.explode(offsets).alias("_offset"))
             .withColumn("calendar_date", F.date_add("_day", F.col("_offset"))))
    before, after = (F.when(side, F.col("_excess")) for side in (F.col("_offset") < 0, F.col("_offset") > 0))
    sums = (asked.hint("merge").join(excess, ["listing_id", "calendar_date"]).groupBy("listing_id", "_day")
            .agg(F.sum(before).alias("_before"), F.count(before).alias("_n_before"),
                 F.sum(after).alias("_after"), F.count(after).alias("_n_after"))
            .where("_n_before > 0 AND _n_after > 0"))
    return (added.hint("merge").join(sums, ["listing_id", "_day"]).withColumn("amenity", F.explode("_added"))
            .groupBy("amenity").agg(
                F.count(F.lit(1)).alias("additions"),
                (F.sum("_before") / F.sum("_n_before")).alias("excess_before"),
                (F.sum("_after") / F.sum("_n_after")).alias("excess_after"))
            .withColumn("lift", F.col("excess_after") - F.col("excess_before")))


def reservation_cancellations(calendar: DataFrame, units: DataFrame) -> DataFrame:
    """Bookings that the latest exports no longer show, wholly or in part.

    A night is a listing's date, or a unit's for listings in the unit export. A
    reservation has lost it when no unit's latest rows for that date name the
    reservation. Every night is judged from one aggregate over its few exports,
    so only nights with a reservation go on.
    """
    columns = ["listing_id", "unit_id", "calendar_date", "reservation_id", "nightly_price", "extracted_at"]
    by_unit = calendar_clean(units, keep=["unit_id", "extracted_at"]).where(F.col("unit_id").isNotNull())
    single = (calendar_clean(calendar, keep=["extracted_at"]).withColumn("unit_id", F.lit(None).cast("long"))
              .join(units.select("listing_id").distinct(), "listing_id", "left_anti"))
    export = F.struct("extracted_at", "reservation_id", "nightly_price")
    nights = (spread(by_unit.select(*columns).unionByName(single.select(*columns)), "listing_id", "unit_id", "calendar_date")
              .groupBy("listing_id", "unit_id", "calendar_date")
              .agg(F.collect_set(export).alias("exports"), F.max("extracted_at").alias("latest"))
              .where(F.exists("exports", lambda e: e["reservation_id"].isNotNull())))
    booked = F.explode(F.array_distinct(F.filter("exports.reservation_id", lambda r: r.isNotNull())))
    own = F.filter("exports", lambda e: e["reservation_id"] == F.col("reservation_id"))
    newest = F.filter("exports", lambda e: (e["extracted_at"] == F.col("latest")) & e["reservation_id"].isNotNull())
    later = F.filter("exports.extracted_at", lambda t: t > F.array_max("own.extracted_at"))
    rows = (nights.withColumn("reservation_id", booked).withColumns({"own": own, "newest": newest})
             .select("listing_id", "reservation_id", "calendar_date",
                     F.array_contains("newest.reservation_id", F.col("reservation_id")).alias("kept"),
                     (F.size("newest") > 0).alias("rebooked"), F.array_max("own.nightly_price").alias("price"),
                     F.array_min(later).alias("noticed_at")))
    dates = (spread(rows, "listing_id", "reservation_id").groupBy("listing_id", "reservation_id", "calendar_date")
             .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("nights"), F.count_if("rebooked").alias("rebooked"),
                  F.sum(F.when(~F.col("rebooked"), F.col("price"))).alias("lost"), F.min("noticed_at").alias("noticed_at")))
    lost = lambda column: F.when(~F.col("kept"), F.col(column))
    return (dates.groupBy("listing_id", "reservation_id")
            .agg(F.sum("nights").alias("booked_nights"), F.sum(lost("nights")).alias("cancelled_nights"),
                 F.sum(lost("rebooked")).alias("rebooked_nights"), F.coalesce(F.sum(lost("lost")), F.lit(0.0)).alias("lost_revenue"),
                 F.min(lost("noticed_at")).alias("noticed_at"))
            .where("cancelled_nights > 0"))


def revenue_change_drivers(daily: DataFrame, clean: DataFrame) -> DataFrame:
    """What drove each neighborhood's revenue change from month to month.

    Every listing-month counts for its own month and as the one before the next,
    so a month meets its predecessor in an aggregate and not in a self-join.
    """
    booked = F.when(is_reserved(), F.col("nightly_price"))
    months = daily.groupBy("listing_id", month_of("calendar_date").alias("month")).agg(
        F.count(booked).alias("n"), F.coalesce(F.sum(booked), F.lit(0.0)).alias("r"))
    sides = F.explode(F.array(F.struct("month", F.lit(0).alias("ago")),
                              F.struct(F.add_months("month", 1).alias("month"), F.lit(1).alias("ago"))))
    of = lambda column, ago: F.max(F.when(F.col("ago") == ago, F.col(column)))
    pairs = (months.select("listing_id", "n", "r", sides.alias("side")).select("listing_id", "n", "r", "side.*")
             .groupBy("listing_id", "month")
             .agg(of("n", 0).alias("n"), of("r", 0).alias("r"), of("n", 1).alias("n0"), of("r", 1).alias("r0")))
    at_old_rate = F.when(F.col("n0") > 0, F.col("r0") * F.col("n") / F.col("n0")).otherwise(F.col("r"))
    both = F.col("n").isNotNull() & F.col("n0").isNotNull()
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    changes = days_with_neighborhood(pairs, clean).groupBy("month", "host_neighborhood").agg(
        total("r").alias("revenue"), total("r0").alias("previous_revenue"),
        total(F.when(F.col("n0").isNull(), F.col("r"))).alias("from_new_listings"),
        total(F.when(F.col("n").isNull(), -F.col("r0"))).alias("from_lost_listings"),
        total(F.when(both, at_old_rate - F.col("r0"))).alias("from_nights"),
        total(F.when(both, F.col("r") - at_old_rate)).alias("from_rate"))
    # The first month has none before it, and the one after the last has no days; few rows are left here.
    everything = Window.partitionBy()
    return (changes.withColumns({"_first": F.min("month").over(everything), "_after": F.max("month").over(everything)})
            .where("month > _first and month < _after").drop("_first", "_after"))
