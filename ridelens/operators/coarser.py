"""Averages over more than one route: for requests whose own route has no trips, and for choices left open.

Both add up the merged summary, never the trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import MEASURES, ROUTE_KEYS
from .aggregate import publish_units, view_to_units
from .serving import REPORT_MEASURES, REQUEST_COLUMNS, request_hour, rounded_averages, split_hot_left_join


def _added() -> list:
    return [total for m in MEASURES for total in (F.sum(f"{m}_count").alias(f"{m}_count"),
                                                  F.try_sum(f"_units_{m}").alias(f"_units_{m}"))]


def report_with_fallback(requests: DataFrame, merged: DataFrame) -> DataFrame:
    """Each request's averages over the routes that agree with it in most of its leading parts.

    ``matched_parts`` says in how many: 4 is the route itself, 3 all its hours, 2 all
    trips of that carrier from that zone, 1 all trips of the carrier, 0 nothing.
    """
    totals = view_to_units(merged).rollup(*ROUTE_KEYS).agg(F.grouping_id().alias("_open"), *_added())
    totals = totals.withColumn("_parts", (4 - F.bit_count("_open")).cast("int")).where("_parts > 0")
    totals = publish_units(totals, keys=["_parts", *ROUTE_KEYS])
    totals = totals.select("_parts", *[F.col(k).alias(f"_{k}") for k in ROUTE_KEYS], *rounded_averages(totals))

    given = [F.col(c) for c in REQUEST_COLUMNS[1:4]] + [request_hour("hour")]
    readable = F.lit(0)
    for k in range(4, 0, -1):  # how many parts can match, up to the first that is missing
        readable = F.when(given[k - 1].isNull(), k - 1).otherwise(readable if k < 4 else F.lit(4))
    tried = requests.select(*REQUEST_COLUMNS, readable.alias("_readable")).withColumn(
        "_try", F.explode(F.sequence(F.lit(0), "_readable")))

    def keys(parts, values) -> list:
        """A part beyond those compared is the same for all; no comparison has a null key and matches nothing."""
        return [F.nullif(parts, F.lit(0))] + [F.when(parts > k, v).otherwise(F.lit(none).cast(kind)) for k, (v, none, kind)
                                              in enumerate(zip(values, ["", "", "", -1], ["string"] * 3 + ["bigint"]))]

    found = split_hot_left_join(tried, totals, keys(tried["_try"], given),
                                keys(totals["_parts"], [totals[f"_{k}"] for k in ROUTE_KEYS]))
    names = [name for _, name in REPORT_MEASURES]
    best = found.groupBy("request_id").agg(F.max_by(
        F.struct(*REQUEST_COLUMNS[1:], F.coalesce("_parts", F.lit(0)).alias("matched_parts"), *names),
        F.coalesce("_parts", F.lit(0))).alias("best"))
    return best.select("request_id", "best.*")


def report_open_choices(merged: DataFrame) -> DataFrame:
    """The averages for every way to set some of a route's four choices and leave the others open, which are NULL.

    ``priced_trips`` counts the trips behind ``avg_price``.
    """
    totals = publish_units(view_to_units(merged).cube(*ROUTE_KEYS).agg(*_added()))
    return totals.select(*ROUTE_KEYS, F.col("revenue_count").alias("priced_trips"), *rounded_averages(totals))
