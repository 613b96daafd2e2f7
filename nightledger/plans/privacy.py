"""Erasing a host's personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the listings export says about the host; the neighborhood describes the listing.
HOST_COLUMNS = ["host_id", "host_name", "host_since", "host_location", "host_verifications"]


def erase_host(listings: DataFrame, host_id: int) -> DataFrame:
    """Raw listings without the personal data of one host; all rows and their other columns stay.

    Rows of that host without a listing id are erased too. Without such a host, or the second time, nothing changes.
    """
    others = ~F.col("host_id").eqNullSafe(F.lit(host_id))
    return listings.select([F.when(others, F.col(c)).alias(c) if c in HOST_COLUMNS else F.col(c) for c in listings.columns])
