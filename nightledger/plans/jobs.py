"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (``listings``, ``listing_calendar``, ``amenity_changes`` and, for jobs on
units, ``unit_calendar`` as Parquet) and returns a DataFrame. Jobs whose output must be stored write it under the
session's shared folder (``spark.checkpoint.dir``) and return the stored table.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.reshape import value_domain
from nightledger.operators.spans import DEALT, Spans
from nightledger.plans import analyses as A
from nightledger.plans import bookings as B
from nightledger.plans import checks as C
from nightledger.plans import diagnostics as D
from nightledger.plans import rentals as R
from nightledger.plans.privacy import erase_host
from nightledger.session import new_run_folder
from nightledger.sources.raw import read_raw
from nightledger.sources.tables import publish_view, write_partitioned, write_table

#: The relations that a build stores: the column that splits their files, if any, and those that sort them.
STORED = {
    "amenity_history": ("valid_from", ["listing_id"]),
    "calendar_daily": ("calendar_date", ["listing_id"]),
    "amenities_wide": (None, []),
    "verifications_wide": (None, []),
    "listings_enriched": (None, ["listing_id", "host_id"]),
    "listing_daily_mart": ("calendar_date", ["listing_id"]),
}


def store(df: DataFrame, name: str, folder: str, dealt: bool = False) -> DataFrame:
    """Write one of the stored relations in its layout and read it back."""
    partition_by, cluster_by = STORED[name]
    if partition_by:
        return write_partitioned(df, f"{folder}/{name}", partition_by, cluster_by, dealt)
    return write_table(df, f"{folder}/{name}", cluster_by)


class Pipeline:
    """Lazily built models over one folder of raw tables.

    Each property is a DataFrame plan; nothing runs until an action. Models
    used by several downstream plans are shared as plan fragments, and
    :meth:`materialize` stores the heavy ones to cut lineage.
    """

    def __init__(self, spark: SparkSession, base_dir: str, as_of=R.DEFAULT_AS_OF):
        self.spark = spark
        self.base_dir = base_dir
        self.as_of = as_of

    # raw
    @cached_property
    def listings(self) -> DataFrame:
        return read_raw(self.spark, self.base_dir, "listings")

    @cached_property
    def calendar(self) -> DataFrame:
        return read_raw(self.spark, self.base_dir, "listing_calendar")

    @cached_property
    def changes(self) -> DataFrame:
        return read_raw(self.spark, self.base_dir, "amenity_changes")

    def without_host(self, host_id: int) -> Pipeline:
        """A pipeline over a stored copy of the listings without one host's personal data.

        Nothing that it builds has ever held these data. Builds and copies made before are other
        folders, to be removed by whoever keeps them.
        """
        erased = Pipeline(self.spark, self.base_dir, self.as_of)
        erased.listings = write_table(erase_host(self.listings, host_id), f"{new_run_folder(self.spark, 'erasure')}/listings")
        return erased

    # staging
    @cached_property
    def listings_clean(self) -> DataFrame:
        return R.listings_clean(self.listings)

    @cached_property
    def calendar_clean(self) -> DataFrame:
        return R.calendar_clean(self.calendar)

    @cached_property
    def amenity_changes_clean(self) -> DataFrame:
        return R.amenity_changes_clean(self.changes)

    # history and amenities
    @cached_property
    def amenity_history(self) -> DataFrame:
        return R.amenity_history(R.amenity_changes_staged(self.changes), self.as_of)

    @cached_property
    def amenities_long(self) -> DataFrame:
        return R.amenities_long(self.amenity_history)

    @cached_property
    def amenities_standardized(self) -> DataFrame:
        return R.amenities_standardized(self.amenities_long)

    @cached_property
    def amenity_versions(self) -> DataFrame:
        return R.amenity_versions(self.amenity_history)

    @cached_property
    def amenities_wide(self) -> DataFrame:
        # The names of the flags need no distinct rows of versions, so these are shuffled once, for the flags.
        listed = self.amenity_history.select(F.explode("amenities_list").alias("amenity"))
        return R.amenities_wide(self.amenities_standardized, value_domain(R.amenities_standardized(listed), "amenity"),
                                reserved=R.MART_FIXED_COLUMNS)

    # verifications
    @cached_property
    def verifications_long(self) -> DataFrame:
        return R.verifications_long(self.listings_clean)

    @cached_property
    def verifications_wide(self) -> DataFrame:
        return R.verifications_wide(self.verifications_long, reserved=R.MART_FIXED_COLUMNS)

    @cached_property
    def listings_enriched(self) -> DataFrame:
        return R.listings_enriched(self.listings_clean, self.verifications_wide)

    # calendar and mart
    @cached_property
    def calendar_daily(self) -> DataFrame:
        return R.calendar_daily(self.calendar_clean)

    @cached_property
    def mart_core(self) -> DataFrame:
        return R.listing_daily_mart_core(self.calendar_daily, self.listings_clean,
                                         self.amenity_versions)

    def mart_with_flags(self, flags: dict[str, str]) -> DataFrame:
        """The mart's fixed columns and a flag column for each named amenity."""
        return R.listing_daily_mart_core(self.calendar_daily, self.listings_clean,
                                         R.version_amenity_flags(self.amenities_standardized, flags))

    @cached_property
    def listing_day_amenities(self) -> DataFrame:
        return R.listing_day_amenities(self.calendar_daily, self.amenities_standardized)

    # tables to be stored by date: their days are shuffled once
    def calendar_to_store(self) -> DataFrame:
        spans = Spans.of(self.calendar_clean, "listing_id", "calendar_date")
        return R.calendar_daily(self.calendar_clean, spans).drop(*DEALT)

    def mart_core_to_store(self) -> DataFrame:
        spans = Spans.of(self.calendar_clean, "listing_id", "calendar_date")
        return R.listing_daily_mart_core(R.calendar_daily(self.calendar_clean, spans), self.listings_clean,
                                         self.amenity_versions, spans, self.calendar_clean)

    def full_mart(self) -> DataFrame:
        spans = Spans.of(self.calendar_daily, "listing_id", "calendar_date")
        return R.listing_daily_mart(spans.deal_days(self.calendar_daily, "calendar_date"), self.listings_clean,
                                    self.amenity_versions, self.verifications_wide, self.amenities_wide,
                                    spans, self.calendar_daily)

    def materialize(self, folder: str | None = None) -> dict[str, DataFrame]:
        """Store the build's tables, in dependency order, and return them.

        History and the daily rollup are stored first and later models read
        the stored files, so a failure late in the build never recomputes the
        raw scans and the lineage of each stored table stays short.
        """
        folder = folder or new_run_folder(self.spark, "build")
        out: dict[str, DataFrame] = {}
        out["amenity_history"] = store(self.amenity_history, "amenity_history", folder)
        out["calendar_daily"] = store(self.calendar_to_store(), "calendar_daily", folder, dealt=True)
        self._use_stored(out, "amenity_history", "calendar_daily",
                         stale=("amenities_long", "amenities_standardized", "amenity_versions",
                                "mart_core", "listing_day_amenities"))
        out["amenities_wide"] = store(self.amenities_wide, "amenities_wide", folder)
        out["verifications_wide"] = store(self.verifications_wide, "verifications_wide", folder)
        self._use_stored(out, "amenities_wide", "verifications_wide", stale=("listings_enriched",))
        out["listings_enriched"] = store(self.listings_enriched, "listings_enriched", folder)
        out["listing_daily_mart"] = store(self.full_mart(), "listing_daily_mart", folder, dealt=True)
        return out

    def _use_stored(self, stored: dict[str, DataFrame], *names: str, stale=()) -> None:
        """Make later plans read the stored tables ``names`` instead of
        recomputing them, and forget the cached plans built on the old ones."""
        for name in names:
            self.__dict__[name] = stored[name]
        for name in stale:
            self.__dict__.pop(name, None)

    def build(self, folder: str | None = None) -> dict[str, DataFrame]:
        """Store the build's tables and publish them, then run all checks over
        them and store the failure report beside them (``quality_report``)."""
        folder = folder or new_run_folder(self.spark, "build")
        out = self.materialize(folder)
        models = self.publish(out)
        out["quality_report"] = write_table(C.quality_report(models, self.listings, self.calendar),
                                            f"{folder}/quality_report")
        return out

    def publish(self, built: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Let SQL in this session read all twelve models by name; a later build takes the names over."""
        return {name: publish_view(df, name) for name, df in self.models(built).items()}

    def models(self, built: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """All twelve models, stored ones taken from ``built``."""
        return {
            "listings_clean": self.listings_clean,
            "calendar_clean": self.calendar_clean,
            "amenity_changes_clean": self.amenity_changes_clean,
            "amenity_history": built["amenity_history"],
            "amenities_long": self.amenities_long,
            "amenities_standardized": self.amenities_standardized,
            "amenities_wide": built["amenities_wide"],
            "verifications_long": self.verifications_long,
            "verifications_wide": built["verifications_wide"],
            "listings_enriched": built["listings_enriched"],
            "calendar_daily": built["calendar_daily"],
            "listing_daily_mart": built["listing_daily_mart"],
        }


def _p(spark: SparkSession, base_dir: str) -> Pipeline:
    return Pipeline(spark, base_dir)


# ------------------------------------------------------------ pipeline models

def listings_clean(spark, base_dir):
    """Cleaned, typed listings (repeats kept, NULL ids dropped)."""
    return _p(spark, base_dir).listings_clean


def calendar_clean(spark, base_dir):
    """Typed calendar rows (repeats kept, rows without listing or date dropped)."""
    return _p(spark, base_dir).calendar_clean


def amenity_changes_clean(spark, base_dir):
    """Change log with parsed, lower-cased amenity lists."""
    return _p(spark, base_dir).amenity_changes_clean


def amenity_history(spark, base_dir):
    """Amenity versions with validity bounds, stored as a table."""
    return store(_p(spark, base_dir).amenity_history, "amenity_history", new_run_folder(spark, "history"))


def amenities_long(spark, base_dir):
    """One row per amenity version and distinct raw amenity value."""
    return _p(spark, base_dir).amenities_long


def amenities_standardized(spark, base_dir):
    """Raw amenity values mapped to canonical ones by the ordered rules."""
    return _p(spark, base_dir).amenities_standardized


def amenities_wide(spark, base_dir):
    """One row per amenity version with one boolean column per standardized amenity."""
    return _p(spark, base_dir).amenities_wide


def verifications_long(spark, base_dir):
    """One row per listing, host and distinct verification method."""
    return _p(spark, base_dir).verifications_long


def verifications_wide(spark, base_dir):
    """One row per listing with one boolean column per verification method."""
    return _p(spark, base_dir).verifications_wide


def listings_enriched(spark, base_dir):
    """Cleaned listings with their verification flags, the raw list dropped."""
    return _p(spark, base_dir).listings_enriched


def calendar_daily(spark, base_dir):
    """Daily calendar rollup, stored partitioned by calendar_date."""
    return store(_p(spark, base_dir).calendar_to_store(), "calendar_daily", new_run_folder(spark, "calendar"), dealt=True)


def listing_daily_mart_core(spark, base_dir):
    """The mart's 31 fixed columns, stored partitioned by calendar_date."""
    return write_partitioned(_p(spark, base_dir).mart_core_to_store(), f"{new_run_folder(spark, 'mart_core')}/table",
                             "calendar_date", ["listing_id"], dealt=True)


def listing_day_amenities(spark, base_dir):
    """Which standardized amenities each listing-day has, with the flag column name."""
    return _p(spark, base_dir).listing_day_amenities


def build_listing_daily_mart(spark, base_dir):
    """Full build: store every heavy model, the full mart and the check report;
    return the mart."""
    return _p(spark, base_dir).build()["listing_daily_mart"]


def quality_report(spark, base_dir):
    """Build the models, then count the failures of all 53 checks."""
    return _p(spark, base_dir).build()["quality_report"]


def published_relations(spark, base_dir):
    """Store and publish all models, then list them as SQL finds them by name."""
    p = _p(spark, base_dir)
    found = []
    for name in p.publish(p.materialize()):
        partition_by, cluster_by = STORED.get(name, (None, []))
        found.append(spark.table(name).agg(
            F.countDistinct("listing_id").alias("listing_count"), F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation_name"), F.lit(name in STORED).alias("stored"),
            F.lit(partition_by).cast("string").alias("partition_by"),
            (F.array(*map(F.lit, cluster_by)) if cluster_by else F.lit(None)).cast("array<string>").alias("cluster_by"),
            "listing_count", "row_count"))
    return reduce(DataFrame.unionByName, found)


def amenity_flag_mart_wide(spark, base_dir):
    """The full mart with all flag columns, stored and published as ``amenity_flag_mart_wide``."""
    return publish_view(_p(spark, base_dir).materialize()["listing_daily_mart"], "amenity_flag_mart_wide")


# ----------------------------------------------------------------- analyses

def monthly_revenue_by_air_conditioning(spark, base_dir):
    """Monthly revenue split by whether the day's amenity version has air conditioning, with shares of the month."""
    mart = _p(spark, base_dir).mart_with_flags({"air_conditioning": "air conditioning"})
    return A.monthly_revenue_by_amenity_flag(mart, "air_conditioning")


def avg_price_change_by_neighborhood(spark, base_dir):
    """Mean per-listing nightly price change between 2021-07-12 and 2022-07-11, per neighborhood."""
    return A.avg_price_change_by_neighborhood(_p(spark, base_dir).mart_core)


def longest_possible_stay(spark, base_dir):
    """Per listing, the longest bookable stay in a run of available days with lockbox and first aid kit."""
    mart = _p(spark, base_dir).mart_with_flags({"lockbox": "lockbox", "first_aid_kit": "first aid kit"})
    return A.longest_possible_stay(mart, ["lockbox", "first_aid_kit"])


def price_change_by_listing(spark, base_dir):
    """Per listing, nightly price on both comparison dates and the change between them."""
    return A.price_change_by_listing(_p(spark, base_dir).calendar_daily)


def availability_runs(spark, base_dir):
    """Every run of consecutive available days per listing, capped by maximum nights."""
    return A.availability_runs(_p(spark, base_dir).calendar_daily)


def reservation_stays(spark, base_dir):
    """Stays rebuilt from reservation ids: nights, revenue and contiguity."""
    return A.reservation_stays(_p(spark, base_dir).calendar_daily)


def min_stay_violations(spark, base_dir):
    """Stays shorter than the minimum nights set on their first night."""
    return A.min_stay_violations(A.reservation_stays(_p(spark, base_dir).calendar_daily, ["minimum_nights"]))


def neighborhood_month_kpis(spark, base_dir):
    """Occupancy, average daily rate and revenue per listed day by neighborhood and month."""
    p = _p(spark, base_dir)
    return A.neighborhood_month_kpis(p.calendar_daily, p.listings_clean)


def host_portfolio_summary(spark, base_dir):
    """Per host: listings, listed and reserved days, revenue, earliest sign-up."""
    p = _p(spark, base_dir)
    return A.host_portfolio_summary(p.calendar_daily, p.listings_clean)


def weekend_price_premium(spark, base_dir):
    """Friday/Saturday against other nights: mean price and premium per neighborhood."""
    p = _p(spark, base_dir)
    return A.weekend_price_premium(p.calendar_daily, p.listings_clean)


def top_revenue_listings_per_neighborhood(spark, base_dir):
    """The ten highest-revenue listings of each neighborhood."""
    p = _p(spark, base_dir)
    return A.top_revenue_listings_per_neighborhood(p.calendar_daily, p.listings_clean)


def neighborhood_price_percentiles(spark, base_dir):
    """Exact nightly price quartiles per neighborhood and month."""
    p = _p(spark, base_dir)
    return A.neighborhood_price_percentiles(p.calendar_daily, p.listings_clean)


def daily_market_summary(spark, base_dir):
    """Per date: listed, available and reserved listings, mean price and revenue."""
    return A.daily_market_summary(_p(spark, base_dir).calendar_daily)


def amenity_adoption_monthly(spark, base_dir):
    """Share of covered listings having each amenity at every month start."""
    return A.amenity_adoption_monthly(_p(spark, base_dir).amenities_standardized)


def amenity_change_diff(spark, base_dir):
    """Amenities added and removed by each version relative to the previous one."""
    return A.amenity_change_diff(_p(spark, base_dir).amenity_history)


def listing_amenities_as_of(spark, base_dir):
    """Each listing's standardized amenity set at 2022-01-01."""
    p = _p(spark, base_dir)
    return A.listing_amenities_as_of(p.amenity_history, p.amenities_standardized)


def verification_coverage_by_neighborhood(spark, base_dir):
    """Share of a neighborhood's listings using each verification method."""
    p = _p(spark, base_dir)
    return A.verification_coverage_by_neighborhood(p.listings_clean, p.verifications_long)


def host_location_breakdown(spark, base_dir):
    """Listings rows by parsed host country and state, with unparsed locations counted."""
    return A.host_location_breakdown(_p(spark, base_dir).listings_clean)


def amenity_value_domain(spark, base_dir):
    """Standardized amenity values with flag column, version count and column position."""
    return A.amenity_value_domain(_p(spark, base_dir).amenities_standardized)


def listing_revenue_ranking_by_month(spark, base_dir):
    """Each listing's monthly revenue ranked within its neighborhood."""
    p = _p(spark, base_dir)
    return A.listing_revenue_ranking_by_month(p.calendar_daily, p.listings_clean)


def stay_limit_changes(spark, base_dir):
    """Days on which a listing's minimum or maximum nights change."""
    return A.stay_limit_changes(_p(spark, base_dir).calendar_daily)


def calendar_coverage_gaps(spark, base_dir):
    """Per listing, its calendar span and the days missing inside it."""
    return A.calendar_coverage_gaps(_p(spark, base_dir).calendar_daily)


def monthly_revenue_by_amenity(spark, base_dir):
    """Per amenity and month, revenue of the days having it and its share of the month."""
    p = _p(spark, base_dir)
    return A.monthly_revenue_by_amenity(p.calendar_daily, p.amenities_standardized)


def approx_price_quantiles(spark, base_dir):
    """Approximate median and 90th percentile nightly price per neighborhood."""
    p = _p(spark, base_dir)
    return A.approx_price_quantiles(p.calendar_daily, p.listings_clean)


def approx_distinct_reservations_by_month(spark, base_dir):
    """Approximate count of distinct reservations per month."""
    return A.approx_distinct_reservations_by_month(_p(spark, base_dir).calendar_clean)


def listing_unit_occupancy(spark, base_dir):
    """Per unit of a multi-unit listing: nights listed, nights reserved and occupancy."""
    return B.listing_unit_occupancy(read_raw(spark, base_dir, "unit_calendar"))


def reservation_revenue_reconciliation(spark, base_dir):
    """Per listing, revenue by stay against revenue by day and what is counted twice."""
    return B.reservation_revenue_reconciliation(_p(spark, base_dir).calendar_daily)


def reservation_cancellations(spark, base_dir):
    """Per reservation that later exports no longer show: nights lost, sold again, and lost revenue."""
    return B.reservation_cancellations(read_raw(spark, base_dir, "listing_calendar"), read_raw(spark, base_dir, "unit_calendar"))


def revenue_change_drivers(spark, base_dir):
    """Per month and neighborhood, the revenue change split into listings, nights and rate."""
    p = _p(spark, base_dir)
    return B.revenue_change_drivers(p.calendar_daily, p.listings_clean)


def month_close_restatement(spark, base_dir):
    """Per month, bookings and revenue as known at its close and today."""
    return B.month_close_restatement(_p(spark, base_dir).calendar)


def booking_pace_by_stay_month(spark, base_dir):
    """Nights on the books per stay month, at the start of every month."""
    return B.booking_pace_by_stay_month(_p(spark, base_dir).calendar)


def bookable_week_supply(spark, base_dir):
    """Listings bookable for seven nights, and the week's price, per check-in date and neighborhood."""
    p = _p(spark, base_dir)
    return B.bookable_week_supply(p.calendar_daily, p.listings_clean)


def amenity_addition_lift(spark, base_dir):
    """Per amenity, occupancy against the market before and after listings added it."""
    p = _p(spark, base_dir)
    return B.amenity_addition_lift(p.amenity_changes_clean, p.calendar_daily)


# ------------------------------------------------------------------- checks

def check_listing_host_not_null(spark, base_dir):
    """Check: cleaned listings without a host id."""
    return C.check_listing_host_not_null(_p(spark, base_dir).listings_clean)


def check_listing_id_unique(spark, base_dir):
    """Check: listing ids on more than one cleaned row."""
    return C.check_listing_id_unique(_p(spark, base_dir).listings_clean)


def check_snapshot_key_unique(spark, base_dir):
    """Check: amenity version keys that repeat (changes at one instant)."""
    return C.check_snapshot_key_unique(_p(spark, base_dir).amenity_history)


def check_calendar_availability_values(spark, base_dir):
    """Check: raw availability codes other than 't' and 'f'."""
    return C.check_calendar_availability_values(_p(spark, base_dir).calendar)


def check_mart_grain(spark, base_dir):
    """Check: listing-days repeated in the mart (repeated listings or overlapping versions)."""
    return C.check_mart_grain(_p(spark, base_dir).mart_core)


def check_interval_order(spark, base_dir):
    """Check: amenity versions ending before they start."""
    return C.check_interval_order(_p(spark, base_dir).amenity_versions)


def check_interval_overlap(spark, base_dir):
    """Check: amenity versions starting before the previous one ends."""
    return C.check_interval_overlap(_p(spark, base_dir).amenity_versions)


def check_single_reservation(spark, base_dir):
    """Check: listing-days with more than one reservation."""
    return C.check_single_reservation(_p(spark, base_dir).calendar_daily)


def check_listing_metrics(spark, base_dir):
    """Check: listings with impossible guest, room, bath, price, review or rating values."""
    return C.check_listing_metrics(_p(spark, base_dir).listings_clean)


def check_night_limits(spark, base_dir):
    """Check: negative stay limits or a minimum above the maximum."""
    return C.check_night_limits(_p(spark, base_dir).calendar_daily)


def check_review_dates(spark, base_dir):
    """Check: last review before first review."""
    return C.check_review_dates(_p(spark, base_dir).listings_clean)


def check_daily_grain(spark, base_dir):
    """Check: listing-days repeated in the daily rollup."""
    return C.check_daily_grain(_p(spark, base_dir).calendar_daily)


# -------------------------------------------------------------- diagnostics

def null_key_counts(spark, base_dir):
    """Raw rows dropped for a missing key, per table and key column."""
    p = _p(spark, base_dir)
    return D.null_key_counts(p.listings, p.calendar, p.changes)


def listing_value_parse_failures(spark, base_dir):
    """Listing cells whose bathroom text or price cannot be read as a number."""
    return D.listing_value_parse_failures(_p(spark, base_dir).listings)


def invalid_list_text_quarantine(spark, base_dir):
    """Quarantined raw rows, stored as their own table."""
    p = _p(spark, base_dir)
    df = R.invalid_list_text(p.listings, p.changes)
    return write_table(df, f"{new_run_folder(spark, 'quarantine')}/table")


def calendar_conflicting_days(spark, base_dir):
    """Listing-days whose raw extracts disagree on availability, price or limits."""
    return D.calendar_conflicting_days(_p(spark, base_dir).calendar_clean)


def calendar_orphan_listings(spark, base_dir):
    """Calendar listing ids without a listings row, with their calendar extent."""
    p = _p(spark, base_dir)
    return D.calendar_orphan_listings(p.calendar_clean, p.listings_clean)


def amenity_gap_days(spark, base_dir):
    """Listing-days inside a listing's history covered by no amenity version."""
    p = _p(spark, base_dir)
    return D.amenity_gap_days(p.calendar_daily, p.amenity_history, p.as_of)


def changelog_timestamp_ties(spark, base_dir):
    """Listings with several changes at one instant and how many distinct sets they carry."""
    return D.changelog_timestamp_ties(_p(spark, base_dir).amenity_changes_clean)


def late_arriving_rows(spark, base_dir):
    """Rows extracted late per table and event month, with the largest delay."""
    p = _p(spark, base_dir)
    return D.late_arriving_rows(p.calendar, p.changes)


def future_dated_changes(spark, base_dir):
    """Amenity changes dated after the as-of day."""
    p = _p(spark, base_dir)
    return D.future_dated_changes(p.changes, p.as_of)


def pivot_name_collisions(spark, base_dir):
    """Flag column names claimed by two values or by a fixed mart column."""
    p = _p(spark, base_dir)
    return D.pivot_name_collisions(p.amenities_standardized, p.verifications_long)


def reservation_listing_conflicts(spark, base_dir):
    """Reservation ids found on more than one listing."""
    return D.reservation_listing_conflicts(_p(spark, base_dir).calendar_clean)


def reservation_lead_time(spark, base_dir):
    """Per reservation, its first extract and the lead in days before the first night."""
    return D.reservation_lead_time(_p(spark, base_dir).calendar)


def calendar_latest_extract(spark, base_dir):
    """Per listing-day, the raw values of its most recent extract."""
    return D.calendar_latest_extract(_p(spark, base_dir).calendar)


# ------------------------------------------------------------ models, graph

def booking_probability_model(spark, base_dir):
    """Probability each listing-day from 2022-04-01 is reserved, learned from earlier days."""
    from nightledger.plans.models import booking_probability
    p = _p(spark, base_dir)
    return booking_probability(p.mart_core, p.calendar_daily)


def nightly_price_model(spark, base_dir):
    """Predicted nightly price for listing-days from 2022-04-01, learned from earlier days."""
    from nightledger.plans.models import nightly_price
    p = _p(spark, base_dir)
    return nightly_price(p.mart_core, p.calendar_daily)


def booked_nights_forecast(spark, base_dir):
    """Nights each neighborhood will have booked in each of the 14 weeks from 2022-04-04, as known on 2022-04-01."""
    from nightledger.plans.models import booked_nights_forecast as forecast
    p = _p(spark, base_dir)
    return forecast(p.calendar, p.listings_clean)


def comparable_listing_prices(spark, base_dir):
    """Each listing's price against that of the ten most similar listings nearby."""
    from nightledger.plans.pricing import comparable_listing_prices as comparables
    p = _p(spark, base_dir)
    return comparables(p.calendar_daily, p.listings_clean, p.amenity_changes_clean)


def nightly_price_recommendation(spark, base_dir):
    """The price that should earn the most for every open night from 2022-07-11."""
    from nightledger.plans.pricing import nightly_price_recommendation as recommendation
    p = _p(spark, base_dir)
    daily = write_table(p.calendar_daily, f"{new_run_folder(spark, 'recommendation')}/daily")
    return recommendation(daily, p.listings_clean, comparable_listing_prices(spark, base_dir))


def host_data_erasure(spark, base_dir, host_id=31000417):
    """The daily mart, rebuilt with everything it stores from listings without one host's personal data."""
    return Pipeline(spark, base_dir).without_host(host_id).build()["listing_daily_mart"].select(*R.MART_FIXED_COLUMNS)


def listing_link_components(spark, base_dir):
    """Connected components of listings linked by a shared host or reservation."""
    from nightledger.plans.graph import listing_link_components as components
    from nightledger.session import shared_folder
    shared_folder(spark)
    p = _p(spark, base_dir)
    return components(p.listings_clean, p.calendar_clean)


def day_status_by_neighborhood_month(spark, base_dir):
    """Reserved, open, owner-blocked and unknown listing-days per neighborhood and month."""
    p = _p(spark, base_dir)
    return A.day_status_by_neighborhood_month(p.calendar_daily, p.listings_clean)


def nightly_price_outliers(spark, base_dir):
    """Listing-days priced far from the listing's median (robust MAD score)."""
    return A.nightly_price_outliers(_p(spark, base_dir).calendar_daily)
