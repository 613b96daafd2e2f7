"""Predictive models over the mart, trained and scored with Spark aggregates.

Both models are hierarchical target encodings: statistics are learned per
listing, per listing and weekday, and per market segment, then blended with
shrinkage toward the broader level when a listing has little history. They
are computed as grouped aggregates and equi-joins, so training is one pass
over the training rows however many listings there are, and scoring is a
join on the listing key (no model object is collected to the driver).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.plans.analyses import days_with_neighborhood, is_reserved
from nightledger.plans.rentals import calendar_clean, calendar_daily
from nightledger.session import shared_folder

CUTOFF = dt.date(2022, 4, 1)
SCORE_END = dt.date(2022, 7, 11)


def _d(value) -> F.Column:
    return F.lit(str(value)).cast("date")


def _blend(value: F.Column, n: F.Column, prior: F.Column, strength: float) -> F.Column:
    """Shrink a group mean toward its prior: (n*value + k*prior) / (n + k)."""
    n = F.coalesce(n, F.lit(0))
    return (F.coalesce(value, prior) * n + prior * F.lit(strength)) / (n + F.lit(strength))


def booking_probability(core: DataFrame, daily: DataFrame, cutoff=CUTOFF,
                        score_end=SCORE_END, strength: float = 20.0) -> DataFrame:
    """Probability that a listing-day is reserved, for days from ``cutoff``.

    Learned from mart rows before the cutoff: the overall reserved rate, the
    rate per segment, per listing, and per listing and weekday, each shrunk
    toward the level above it.
    """
    shared_folder(core.sparkSession)
    # One stored table of sums per listing and weekday; everything else comes from it.
    train = (core.where(F.col("calendar_date") < _d(cutoff))
             .groupBy("listing_id", "host_neighborhood", F.dayofweek("calendar_date").alias("dow"))
             .agg(F.count_if(F.col("reservation_count") > 0).alias("y"), F.count(F.lit(1)).alias("n"))
             .checkpoint())
    rate, n = F.sum("y") / F.sum("n"), F.sum("n")
    # The market-wide rate is one number, read once as a literal.
    p0 = train.agg(rate).first()[0]
    seg = train.groupBy("host_neighborhood").agg(rate.alias("p_seg"), n.alias("n_seg"))
    per_listing = train.groupBy("listing_id").agg(
        rate.alias("p_l"), n.alias("n_l"), F.min("host_neighborhood").alias("host_neighborhood"))
    per_dow = train.groupBy("listing_id", "dow").agg(rate.alias("p_ld"), n.alias("n_ld"))
    scored = (daily.where((F.col("calendar_date") >= _d(cutoff))
                          & (F.col("calendar_date") <= _d(score_end)))
              .select("listing_id", "calendar_date").distinct()
              .withColumn("dow", F.dayofweek("calendar_date")))
    s = (scored.withColumn("p0", F.lit(p0 if p0 is not None else 0.0).cast("double"))
         .join(per_listing, "listing_id", "left")
         .join(seg, "host_neighborhood", "left")
         .join(per_dow, ["listing_id", "dow"], "left"))
    p_seg = _blend(F.col("p_seg"), F.col("n_seg"), F.col("p0"), strength)
    p_l = _blend(F.col("p_l"), F.col("n_l"), p_seg, strength)
    p = _blend(F.col("p_ld"), F.col("n_ld"), p_l, strength)
    return s.select("listing_id", "calendar_date",
                    F.least(F.greatest(F.coalesce(p, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
                    .alias("probability"))


def nightly_price(core: DataFrame, daily: DataFrame, cutoff=CUTOFF, score_end=SCORE_END,
                  half_life: float = 20.0, strength: float = 5.0) -> DataFrame:
    """Predicted nightly price for listing-days from ``cutoff`` on.

    The estimate is the listing's median price over all training days, in which
    a day's weight halves every ``half_life`` days before the cutoff but never
    vanishes, times the listing's weekday factor, shrunk toward the
    neighborhood median when the listing has little history, and falling back
    to the listing's advertised price, then the neighborhood, then the market.
    """
    shared_folder(core.sparkSession)
    age = F.datediff(_d(cutoff), "calendar_date")
    weight = F.ceil(1000 * F.pow(F.lit(0.5), age / half_life)).cast("long")
    # One stored table of how often each listing had a price on a weekday; everything else comes from it.
    train = (core.where((F.col("calendar_date") < _d(cutoff)) & F.col("nightly_price").isNotNull())
             .groupBy("listing_id", "host_neighborhood", F.dayofweek("calendar_date").alias("dow"), "nightly_price")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("weight"),
                  F.max("listing_price").alias("listing_price"))
             .checkpoint())
    mean = F.sum(F.col("nightly_price") * F.col("n")) / F.sum("n")
    median = lambda frequency: F.percentile("nightly_price", F.lit(0.5), F.col(frequency))
    per_listing = train.groupBy("listing_id").agg(
        median("weight").alias("m_l"), (F.sum("weight") / 1000).alias("n_l"), mean.alias("_avg_l"),
        F.min("host_neighborhood").alias("host_neighborhood"), F.max("listing_price").alias("listing_price"))
    per_dow = train.groupBy("listing_id", "dow").agg(mean.alias("_avg_ld"))
    nb = train.groupBy("host_neighborhood").agg(median("n").alias("m_nb"))
    m0 = train.agg(median("n")).first()[0]
    scored = (daily.where((F.col("calendar_date") >= _d(cutoff))
                          & (F.col("calendar_date") <= _d(score_end))
                          & F.col("nightly_price").isNotNull())
              .select("listing_id", "calendar_date").distinct()
              .withColumn("dow", F.dayofweek("calendar_date")))
    s = (scored.withColumn("m0", F.lit(m0).cast("double"))
         .join(per_listing, "listing_id", "left")
         .join(nb, "host_neighborhood", "left")
         .join(per_dow, ["listing_id", "dow"], "left"))
    prior = F.coalesce(F.col("listing_price"), F.col("m_nb"), F.col("m0"))
    base = _blend(F.col("m_l"), F.col("n_l"), prior, strength)
    pred = base * F.coalesce(F.try_divide(F.col("_avg_ld"), F.nullif(F.col("_avg_l"), F.lit(0.0))), F.lit(1.0))
    return s.select("listing_id", "calendar_date",
                    F.greatest(F.coalesce(pred, F.lit(0.0)), F.lit(0.0)).alias("predicted_price"))


def booked_nights_forecast(calendar: DataFrame, clean: DataFrame, cutoff=CUTOFF, weeks: int = 14,
                           history_weeks: int = 12, strength: float = 100.0) -> DataFrame:
    """Nights that each neighborhood will have booked in each of the weeks that begin after ``cutoff``.

    Only calendar rows extracted before the cutoff are used. Nights already in the calendar count as they stand.
    The others, up to the number that the neighborhood usually lists, are booked at its rate of the last
    ``history_weeks`` full weeks, shrunk toward the whole market's by ``strength`` nights.
    """
    shared_folder(calendar.sparkSession)
    first = cutoff + dt.timedelta(days=-cutoff.weekday() % 7)
    full = cutoff - dt.timedelta(days=cutoff.weekday())
    known = calendar_daily(calendar_clean(calendar.where(F.col("extracted_at") < F.lit(str(cutoff)).cast("timestamp_ntz"))))
    # One stored row per week and neighborhood; everything else comes from it.
    known = (days_with_neighborhood(known, clean)
             .groupBy(F.trunc("calendar_date", "week").alias("week_start"), "host_neighborhood")
             .agg(F.count(F.lit(1)).alias("listed"), F.count_if(is_reserved()).alias("booked"))
             .checkpoint())
    past = known.where((F.col("week_start") < _d(full)) & (F.col("week_start") >= _d(full - dt.timedelta(weeks=history_weeks))))
    market = past.agg(F.sum("booked") / F.sum("listed")).first()[0] or 0.0
    usual = past.groupBy("host_neighborhood").agg(
        (F.sum("listed") / history_weeks).alias("usual"),
        ((F.sum("booked") + strength * market) / (F.sum("listed") + strength)).alias("rate"))
    mondays = F.explode(F.array(*[_d(first + dt.timedelta(weeks=k)) for k in range(weeks)]))
    unnamed = clean.sparkSession.range(1).select(F.lit(None).cast("string").alias("host_neighborhood"))
    rows = clean.select("host_neighborhood").unionByName(unnamed).distinct().withColumn("week_start", mondays)
    usual = usual.withColumnRenamed("host_neighborhood", "_usual_of")
    known = known.withColumnsRenamed({"host_neighborhood": "_known_of", "week_start": "_week"})
    here = F.col("host_neighborhood")
    still_open = F.greatest(F.coalesce("usual", F.lit(0.0)) - F.coalesce("listed", F.lit(0)), F.lit(0.0))
    return (rows.join(usual, here.eqNullSafe(F.col("_usual_of")), "left")
            .join(known, here.eqNullSafe(F.col("_known_of")) & (F.col("week_start") == F.col("_week")), "left")
            .select("week_start", "host_neighborhood",
                    (F.coalesce("booked", F.lit(0)) + F.coalesce("rate", F.lit(0.0)) * still_open).alias("forecast_nights")))
