"""Correct the speed layer's totals by its own log of micro-batches.

Every finished attempt of a micro-batch has added its messages to the totals.  A
message read by no finished attempt is missing from them; one read by several is in
them more than once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import MEASURES, ROUTE_KEYS
from .aggregate import add_views, publish_units, raw_summary
from .enrich import kept_trips
from .messages import LAG_SLICE, typed_messages


def miscounted_messages(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed messages that the totals don't hold exactly once, with ``copies``: how many to add, or below 0 to take away.

    Messages after the last offset that any attempt was to read aren't due yet.
    """
    due = log.agg(F.max("last_offset")).first()[0]
    ranges = log.where("finished_at IS NOT NULL AND last_offset >= first_offset").select("first_offset", "last_offset").withColumn(
        "slice", F.explode(F.expr(f"sequence(first_offset DIV {LAG_SLICE}, last_offset DIV {LAG_SLICE})")))
    offsets = feed.select("msg_offset", F.expr(f"msg_offset DIV {LAG_SLICE}").alias("slice"))
    counted = (offsets.join(ranges, "slice").where("msg_offset BETWEEN first_offset AND last_offset")
               .groupBy("msg_offset").agg(F.count("*").alias("times")))
    copies = (1 - F.coalesce("times", F.lit(0))).cast("bigint")
    return (feed.where(F.col("msg_offset") <= F.lit(due)).join(counted, "msg_offset", "left")
            .withColumn("copies", copies).drop("times").where("copies <> 0"))


def corrections(log: DataFrame, feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Per route, what must be added to its stored speed totals, and the trips counted never or too often."""
    kept = kept_trips(typed_messages(miscounted_messages(log, feed), keep=["copies"]), zones)
    n = F.col("copies")
    trips = kept.groupBy(*ROUTE_KEYS).agg(F.count_if(n > 0).alias("missed"),
                                          F.coalesce(F.sum(F.when(n < 0, -n)), F.lit(0)).alias("surplus"))
    totals = publish_units(raw_summary(kept, copies="copies")).na.fill(0)
    return trips.join(totals, ROUTE_KEYS)


def corrected(stored: DataFrame, by_route: DataFrame) -> DataFrame:
    """The stored speed totals with their corrections; routes left without any trip go.

    ``stored`` itself stays as it was logged, so repeating the repair changes nothing.
    """
    both = add_views(stored, by_route.drop("missed", "surplus"))
    return both.where(" OR ".join(f"{m}_count <> 0" for m in MEASURES))
