"""What a night should cost: comparable listings and the price that should earn the most."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.metrics import percent
from nightledger.plans.analyses import is_reserved, listing_neighborhoods
from nightledger.plans.rentals import DEFAULT_AS_OF, amenities_standardized
from nightledger.session import new_run_folder
from nightledger.sources.tables import read_table, write_table

_MARKET = ["host_neighborhood", "is_entire_property", "is_private_room", "accommodates_count"]
_LISTINGS_AT_ONCE = 2000


def latest_amenities(changes_clean: DataFrame, before=dt.date(2022, 7, 12)) -> DataFrame:
    """Each listing's standardized amenities at its latest change before a day that names any."""
    at_once = (changes_clean.where((F.size("amenities_list") > 0) & (F.col("change_at") < F.lit(str(before)).cast("timestamp_ntz")))
               .groupBy("listing_id", "change_at").agg(F.flatten(F.collect_set("amenities_list")).alias("amenities")))
    latest = at_once.groupBy("listing_id").agg(F.max_by("amenities", "change_at").alias("amenities"))
    return (amenities_standardized(latest.select("listing_id", F.explode("amenities").alias("amenity")))
            .groupBy("listing_id").agg(F.collect_set("amenity").alias("amenities")))


def _most_similar(count: int):
    """For two blocks of listings, the most similar ones of the second block to each of the first."""
    def flags(amenities: pd.Series, known: pd.Index) -> np.ndarray:
        found = known.get_indexer(amenities.explode())
        rows = np.repeat(np.arange(len(amenities)), amenities.str.len())
        out = np.zeros((len(amenities), len(known)), np.float32)
        out[rows[found >= 0], found[found >= 0]] = 1
        return out

    def compare(listings: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values("listing_id")
        known = pd.Index(others["amenities"].explode().unique())
        common = (flags(listings["amenities"], known) @ flags(others["amenities"], known).T).astype(float)
        either = listings["amenities"].str.len().to_numpy()[:, None] + others["amenities"].str.len().to_numpy() - common
        ids, prices = others["listing_id"].to_numpy(), others["listing_price"].to_numpy()
        distance = np.where(listings["listing_id"].to_numpy()[:, None] == ids, np.inf, 1 - common / either)
        best = np.argsort(distance, axis=1, kind="stable")[:, :count]
        nearest = np.take_along_axis(distance, best, axis=1)
        row, place = np.nonzero(nearest <= 1)
        other = best[row, place]
        return pd.DataFrame({"listing_id": listings["listing_id"].to_numpy()[row], "distance": nearest[row, place],
                             "id": ids[other], "price": prices[other]})

    return compare


def comparable_listing_prices(daily: DataFrame, clean: DataFrame, changes_clean: DataFrame, count: int = 10) -> DataFrame:
    """Each listing's price against the median price of its most similar comparable listings.

    Comparable ones share neighborhood and room type and take one guest more or less at most. They are ranked by
    the share of common amenities, ties by the smaller id. A listing counts for three sizes, so comparable ones
    meet on equal keys. A large market is cut into blocks of about 2,000 listings; every two blocks are compared in a
    task of their own, which passes on only the best of each listing.
    """
    prices = daily.groupBy("listing_id").agg(F.avg("nightly_price").alias("listing_price")).where("listing_price is not null")
    market = clean.select("listing_id", *_MARKET).dropna(subset=["host_neighborhood", "accommodates_count"]).distinct()
    path = f"{new_run_folder(daily.sparkSession, 'comparables')}/listings"
    listings = write_table(market.join(prices, "listing_id").join(latest_amenities(changes_clean), "listing_id"), path)
    size = F.col("accommodates_count")
    others = read_table(daily.sparkSession, path).withColumn("accommodates_count", F.explode(F.array(size - 1, size, size + 1))).distinct()
    blocks = others.groupBy(*_MARKET).agg(F.ceil(F.count("*") / _LISTINGS_AT_ONCE).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("listing_id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    keys = [*_MARKET, "block", "other_block"]
    left = listings.join(blocks, _MARKET).withColumn("block", own).withColumn("other_block", every).drop("blocks")
    right = others.join(blocks, _MARKET).withColumn("other_block", own).withColumn("block", every).drop("blocks")
    similar = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        _most_similar(count), "listing_id long, distance double, id long, price double")
    best = (similar.groupBy("listing_id")
            .agg(F.slice(F.sort_array(F.collect_set(F.struct("distance", "id", "price"))), 1, count).alias("best"))
            .withColumn("_sorted", F.sort_array("best.price")))
    middle = lambda k: F.element_at("_sorted", (F.floor((F.size("_sorted") + k) / 2)).cast("int"))
    return (best.join(listings.select("listing_id", "listing_price").distinct(), "listing_id")
            .select("listing_id", F.col("best.id").alias("comparables"), "listing_price",
                    ((middle(1) + middle(2)) / 2).alias("comparable_price"))
            .withColumn("gap_pct", percent(F.col("listing_price") - F.col("comparable_price"), F.col("comparable_price"), None)))


def nightly_price_recommendation(daily: DataFrame, clean: DataFrame, comparables: DataFrame, today=DEFAULT_AS_OF,
                                 strength: float = 50.0, pull: float = 0.25) -> DataFrame:
    """The price that should earn the most for every open night from ``today`` on.

    Prices are taken relative to the listing's own median price, of which comparable listings make up the share ``pull``
    (as a geometric mean), as guests may pay more or less for what amenities don't show. Past nights that were booked or open show by how much a higher relative price lowers the chance of a booking
    (a straight line for each neighborhood). A night's demand is the share of its neighborhood's nights that are
    booked for that date so far, shrunk by ``strength`` nights toward the share usual on that weekday. The
    price with the highest product of price and chance is recommended, within the middle 90% of relative prices that
    guests have paid there. Nights of listings without any price, and of neighborhoods without bookings, are left out.
    """
    today = F.lit(str(today)).cast("date")
    # A listing of several neighborhoods is judged by the first one, so a night has one recommendation.
    homes = listing_neighborhoods(clean).groupBy("listing_id").agg(F.min("host_neighborhood").alias("host_neighborhood"))
    own = daily.groupBy("listing_id").agg(F.median("nightly_price").alias("_own"))
    similar = F.coalesce(F.when(F.col("comparable_price") > 0, F.col("comparable_price")), F.col("_own"))
    reference = (own.join(comparables.select("listing_id", "comparable_price"), "listing_id", "left").join(homes, "listing_id", "left")
                 .select("listing_id", F.coalesce("host_neighborhood", F.lit("")).alias("market"),
                         (F.pow("_own", F.lit(1 - pull)) * F.pow(similar, F.lit(pull))).alias("reference_price"))
                 .where("reference_price > 0"))
    nights = write_table(
        daily.where(is_reserved() | F.col("is_available")).join(reference, "listing_id")
        .select("listing_id", "calendar_date", "market", "reference_price", "nightly_price", is_reserved().cast("int").alias("booked"),
                F.dayofweek("calendar_date").alias("weekday"), (F.col("nightly_price") / F.col("reference_price")).alias("level")),
        f"{new_run_folder(daily.sparkSession, 'recommendation')}/nights")
    past = nights.where(F.col("calendar_date") < today)
    paid = F.percentile_approx(F.when(F.col("booked") == 1, F.col("level")), [0.05, 0.95], 1000)
    response = past.where("level is not null").groupBy("market").agg(
        F.regr_slope("booked", "level").alias("slope"), F.avg("level").alias("usual_level"), paid.alias("paid")).where("paid is not null")
    season = past.groupBy("market", "weekday").agg(F.avg("booked").alias("usual"))
    coming = nights.where(F.col("calendar_date") >= today)
    so_far = coming.groupBy("market", "calendar_date").agg(F.sum("booked").alias("taken"), F.count("*").alias("offered"))
    demand = (F.col("taken") + strength * F.col("usual")) / (F.col("offered") + strength)
    chance = lambda level: F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("demand") + F.col("slope") * (level - F.col("usual_level"))))
    # The top of the parabola level * chance(level); without a falling demand the highest level paid.
    top = F.when(F.col("slope") < 0, (F.col("usual_level") - F.col("demand") / F.col("slope")) / 2).otherwise(F.col("paid")[1])
    return (coming.where("booked = 0").join(response, "market").join(season, ["market", "weekday"]).join(so_far, ["market", "calendar_date"])
            .withColumns({"demand": demand, "slope": F.coalesce("slope", F.lit(0.0))})
            .withColumn("best", F.least(F.greatest(top, F.col("paid")[0]), F.col("paid")[1]))
            .select("listing_id", "calendar_date", "nightly_price", "reference_price",
                    F.round(F.col("best") * F.col("reference_price")).alias("recommended_price"),
                    chance(F.col("best")).alias("booking_chance")))
