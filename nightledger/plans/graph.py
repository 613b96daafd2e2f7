"""Connected components of listings linked by a shared host or reservation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.components import connected_components


def listing_links(clean_listings: DataFrame, clean_calendar: DataFrame) -> DataFrame:
    """Bipartite memberships (listing_id, group): hosts and reservations as groups."""
    hosts = (clean_listings.where(F.col("host_id").isNotNull())
             .select("listing_id", F.concat(F.lit("h"), F.col("host_id").cast("string"))
                     .alias("grp")))
    res = (clean_calendar.where(F.col("reservation_id").isNotNull())
           .select("listing_id", F.concat(F.lit("r"), F.col("reservation_id").cast("string"))
                   .alias("grp")))
    links = hosts.unionByName(res).distinct()
    # A group with a single listing links nothing; most reservations are such
    # groups, so they are dropped before any iteration sees them.
    sizes = links.groupBy("grp").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return links.join(sizes.select("grp"), "grp", "left_semi")


def listing_link_components(clean_listings: DataFrame, clean_calendar: DataFrame) -> DataFrame:
    """Components of all listing ids in either table."""
    nodes = (clean_listings.select("listing_id")
             .unionByName(clean_calendar.select("listing_id")).distinct())
    # Members of a group are linked through its smallest listing, one link each.
    members = listing_links(clean_listings, clean_calendar)
    first = members.groupBy("grp").agg(F.min("listing_id").alias("first"))
    found = connected_components(members.join(first, "grp").select("listing_id", "first"))
    labels = nodes.join(found, nodes["listing_id"] == found["node"], "left").select(
        "listing_id", F.coalesce("component", "listing_id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("listing_id", "component_id", "component_size")
