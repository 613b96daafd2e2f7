"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from nightledger.plans import analyses as A
from nightledger.plans import jobs
from tests.conftest import data_dir


def test_distinct_reservations_within_five_percent(spark):
    folder = f"{data_dir()}/sf0.01"
    est = jobs.approx_distinct_reservations_by_month(spark, folder)
    exact = (jobs.calendar_clean(spark, folder).where(F.col("reservation_id").isNotNull())
             .groupBy(F.trunc("calendar_date", "month").alias("month"))
             .agg(F.countDistinct("reservation_id").alias("exact")))
    rows = est.join(exact, "month", "full").collect()
    assert rows
    for r in rows:
        assert r.reservations_est is not None and r.exact is not None
        assert abs(r.reservations_est - r.exact) <= 0.05 * r.exact


def test_price_quantiles_within_rank_error(spark):
    folder = f"{data_dir()}/sf0.01"
    p = jobs.Pipeline(spark, folder)
    est = {r.host_neighborhood: r for r in jobs.approx_price_quantiles(spark, folder).collect()}
    values = (A.days_with_neighborhood(p.calendar_daily.where(F.col("nightly_price").isNotNull()),
                                       p.listings_clean)
              .groupBy("host_neighborhood")
              .agg(F.sort_array(F.collect_list("nightly_price")).alias("v")).collect())
    assert len(values) == len(est)
    for row in values:
        v = row.v
        n = len(v)
        e = est[row.host_neighborhood]
        assert e.n == n
        for q, got in ((0.5, e.p50_est), (0.9, e.p90_est)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks, "estimate must be a value of the group"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
