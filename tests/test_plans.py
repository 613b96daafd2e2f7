"""Physical plans stay JVM-side and never pair rows without a key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nightledger.plans import analyses as A
from nightledger.plans import jobs
from tests.conftest import data_dir

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

# Jobs whose plan is built without writing anything.
PLAN_JOBS = [
    "listings_clean", "calendar_clean", "amenity_changes_clean", "amenities_long",
    "amenities_standardized", "verifications_long", "listing_day_amenities",
    "monthly_revenue_by_air_conditioning", "avg_price_change_by_neighborhood",
    "longest_possible_stay", "price_change_by_listing", "availability_runs",
    "reservation_stays", "min_stay_violations", "neighborhood_month_kpis",
    "host_portfolio_summary", "weekend_price_premium", "top_revenue_listings_per_neighborhood",
    "neighborhood_price_percentiles", "daily_market_summary", "amenity_adoption_monthly",
    "amenity_change_diff", "listing_amenities_as_of", "verification_coverage_by_neighborhood",
    "host_location_breakdown", "amenity_value_domain", "stay_limit_changes",
    "calendar_coverage_gaps", "monthly_revenue_by_amenity", "approx_price_quantiles",
    "approx_distinct_reservations_by_month", "check_listing_host_not_null",
    "check_listing_id_unique", "check_snapshot_key_unique", "check_calendar_availability_values",
    "check_mart_grain", "check_interval_order", "check_interval_overlap",
    "check_single_reservation", "check_listing_metrics", "check_night_limits",
    "check_review_dates", "check_daily_grain", "null_key_counts",
    "listing_value_parse_failures", "calendar_conflicting_days", "calendar_orphan_listings",
    "amenity_gap_days", "changelog_timestamp_ties", "late_arriving_rows",
    "future_dated_changes", "pivot_name_collisions", "reservation_listing_conflicts",
    "reservation_lead_time", "calendar_latest_extract", "booking_probability_model",
    "nightly_price_model", "day_status_by_neighborhood_month", "nightly_price_outliers",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_python_or_keyless_join(spark, name):
    folder = f"{data_dir()}/sf0.001"
    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans a {word}"


def test_calendar_scan_prunes_columns_and_pushes_filters(spark):
    folder = f"{data_dir()}/sf0.001"
    df = jobs.avg_price_change_by_neighborhood(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(listing_id), IsNotNull(date), EqualTo(date" in plan or \
        "Or(EqualTo(date" in plan
    assert "ReadSchema: struct<listing_id:bigint,date:date,available:string" not in plan


def test_run_lengths_sum_to_available_days(spark):
    folder = f"{data_dir()}/sf0.01"
    p = jobs.Pipeline(spark, folder)
    runs = A.availability_runs(p.calendar_daily).groupBy("listing_id").agg(
        F.sum("run_days").alias("n"))
    avail = p.calendar_daily.where(F.col("is_available")).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n"))
    assert sorted(runs.collect()) == sorted(avail.collect())


@pytest.mark.parametrize("mart", ["mart_core", "full_mart"])
def test_days_get_their_listings_texts_in_the_last_join(spark, mart):
    rows = getattr(jobs.Pipeline(spark, f"{data_dir()}/sf0.001"), mart)
    plan = (rows() if mart == "full_mart" else rows)._jdf.queryExecution().optimizedPlan().toString()
    last = next(line for line in plan.splitlines() if "Join LeftOuter" in line)
    assert "valid_from" not in last
