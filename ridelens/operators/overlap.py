"""One view from two layers that hold some of the same trips.

Trips carry no id, so a trip is known by its 24 values.  Within a layer, equal
rows are different trips; across layers they are copies.  Together both layers
therefore hold as many of them as the one that has more.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import TRIP_COLUMNS, TRIP_FIELDS
from .aggregate import route_hourly
from .enrich import kept_trips


def _to_millis(trips: DataFrame) -> DataFrame:
    """The trip columns, times cut to the millisecond as feed messages carry them."""
    return trips.select(*[F.timestamp_millis(F.unix_millis(n)).alias(n) if t == "timestamp" else n
                          for n, t in TRIP_FIELDS])


def trips_of_both_layers(left: DataFrame, right: DataFrame) -> DataFrame:
    """Each trip of either layer, with ``copies``: how many such trips there are.

    Only trips requested while both layers were taking requests can be in both.
    They are grouped; all others pass without a shuffle.  Trips without a request
    time may be in both as well.
    """
    left, right = _to_millis(left), _to_millis(right)
    spans = [layer.agg(F.min("request_datetime").alias("first"), F.max("request_datetime").alias("last"))
             for layer in (left, right)]
    span = spans[0].union(spans[1]).agg(F.count("first").alias("layers"), F.max("first").alias("first"),
                                        F.min("last").alias("last")).first()
    requested, one = F.col("request_datetime"), F.lit(1).cast("bigint")
    shared = requested.isNull()
    if span["layers"] == 2:
        # As literals, the bounds reach the scan.
        shared = shared | requested.between(F.lit(span["first"]), F.lit(span["last"]))
    sides = [layer.select("*", F.lit(k).alias("_side")) for k, layer in enumerate((left, right))]
    both = sides[0].unionByName(sides[1])
    grouped = both.where(shared).groupBy(*TRIP_COLUMNS).agg(
        F.greatest(F.count_if(F.col("_side") == 0), F.count_if(F.col("_side") == 1)).alias("copies"))
    return grouped.unionByName(both.where(~shared).drop("_side").withColumn("copies", one))


def merge_overlapping(left: DataFrame, right: DataFrame, zones: DataFrame) -> DataFrame:
    """The route-hour view of the trips of both layers, each counted once.

    Swapping the layers changes nothing, and where they cut the trips doesn't
    matter as long as none lies between them."""
    return route_hourly(kept_trips(trips_of_both_layers(left, right), zones), copies="copies")
