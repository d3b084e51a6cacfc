"""Zone enrichment and derived trip columns.

Trips carry integer zone ids; the zone lookup carries them as text.  A lookup
row matches an id when its trimmed text is ASCII digits of that value.  The
lookup is a small fixed-size dimension, so it is broadcast (after a size
check) and both zone joins run map-side: the skewed pickup zones never meet a
shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import (
    carrier_of,
    dollars,
    pickup_hour,
    revenue_cents,
    wait_seconds,
)
from ..functions.parsing import zone_number
from ..schemas import TRIP_COLUMNS
from ..session import sized_broadcast

ZONE_ATTRIBUTES = ["borough", "zone", "service_zone"]


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Lookup rows with a usable integer id: (location_num, borough, zone,
    service_zone).  An id listed twice stays listed twice."""
    return (zones.select(zone_number("locationid").alias("location_num"), *ZONE_ATTRIBUTES)
            .where(F.col("location_num").isNotNull()))


def join_zones(trips: DataFrame, zones: DataFrame, broadcast: bool = True) -> DataFrame:
    """Left-join every trip to the lookup rows of its pickup and of its
    dropoff id, adding ``pickup_*`` and ``dropoff_*`` attributes.

    No match gives NULLs; an id listed twice gives one row per listing.
    """
    dim = zone_dimension(zones)
    if broadcast:
        dim = sized_broadcast(dim)
    pu = dim.select(F.col("location_num").alias("_pu_num"),
                    *[F.col(a).alias(f"pickup_{a}") for a in ZONE_ATTRIBUTES])
    do = dim.select(F.col("location_num").alias("_do_num"),
                    *[F.col(a).alias(f"dropoff_{a}") for a in ZONE_ATTRIBUTES])
    out = trips.join(pu, trips["pulocationid"] == pu["_pu_num"], "left")
    out = out.join(do, out["dolocationid"] == do["_do_num"], "left")
    return out.drop("_pu_num", "_do_num")


def with_derived(trips: DataFrame) -> DataFrame:
    """Add hour of pickup, revenue in cents and wait time in seconds."""
    return trips.select(
        "*",
        pickup_hour().alias("hour_in_day"),
        revenue_cents().alias("revenue_cents"),
        wait_seconds().alias("wait_time"),
    )


ENRICHED_ZONE_COLUMNS = [f"{side}_{a}" for side in ("pickup", "dropoff") for a in ZONE_ATTRIBUTES]


def enrich(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The 33-column enriched trips: the trip columns, six zone columns,
    hour_in_day, revenue (exact to the cent, NULL if any part is NULL) and
    wait_time."""
    e = with_derived(join_zones(trips, zones))
    return e.select(*TRIP_COLUMNS, *ENRICHED_ZONE_COLUMNS, "hour_in_day",
                    dollars("revenue_cents").alias("revenue"), "wait_time")


def kept_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Enriched trips that can be filed under a route: licence, both zone
    names and hour present.  Adds the decoded ``carrier`` and keeps
    ``revenue_cents`` for exact sums.

    The NULL checks on the zone names let Catalyst turn both outer joins
    into inner joins.
    """
    e = with_derived(join_zones(trips, zones))
    return (e.where(F.col("hvfhs_license_num").isNotNull()
                    & F.col("pickup_zone").isNotNull()
                    & F.col("dropoff_zone").isNotNull()
                    & F.col("hour_in_day").isNotNull())
            .withColumn("carrier", carrier_of("hvfhs_license_num")))
