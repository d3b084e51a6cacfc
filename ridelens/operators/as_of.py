"""Reports as they stood when they were asked for.

Requests and live trips of one route lie on one time line.  A running sum gives
each request the totals of all trips received by then.  The line is cut into
minutes, so that a popular route is summed by many tasks: a request's totals are
those of its own minute so far, and those of all minutes before.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import MEASURES, ROUTE_KEYS
from .aggregate import measure_units, publish_units, view_to_units
from .serving import REQUEST_COLUMNS, request_hour, rounded_averages, split_hot_left_join

_TOTALS = ["live_trips"] + [c for m in MEASURES for c in (f"{m}_count", f"_units_{m}")]


def timeline(requests: DataFrame, live: DataFrame) -> DataFrame:
    """Requests and the live trips of their routes, by route and time (``at``).

    ``live`` holds kept trips with the ``broker_time`` at which they were received.
    """
    parts = ["carrier", "pickup_location", "dropoff_location"]
    keys = [F.col(p).alias(k) for p, k in zip(parts, ROUTE_KEYS)] + [request_hour("hour").alias("hour_in_day")]
    asked = requests.select(F.struct("requested_at", *REQUEST_COLUMNS).alias("request"), *keys,
                            F.col("requested_at").alias("at")).dropna(subset=ROUTE_KEYS)
    units = measure_units(live)
    totals = [F.lit(1).cast("bigint").alias("live_trips")]
    for m in MEASURES:
        totals += [F.when(units[m].isNotNull(), 1).otherwise(0).cast("bigint").alias(f"{m}_count"),
                   F.coalesce(units[m], F.lit(0)).cast("bigint").alias(f"_units_{m}")]
    trips = live.join(asked.select(*ROUTE_KEYS).distinct(), ROUTE_KEYS, "left_semi")
    trips = trips.select(F.lit(None).cast(asked.schema["request"].dataType).alias("request"), *ROUTE_KEYS,
                         F.col("broker_time").alias("at"), *totals)
    return trips.unionByName(asked.select("*", *[F.lit(0).cast("bigint").alias(c) for c in _TOTALS]))


def totals_when_asked(line: DataFrame) -> DataFrame:
    """Each request of a timeline with its route's live totals at that time.

    Trips received at the very moment of the request count.  ``line`` is read twice.
    """
    line = line.withColumn("minute", F.date_trunc("minute", "at"))
    by_minute = line.groupBy(*ROUTE_KEYS, "minute").agg(*[F.try_sum(c).alias(c) for c in _TOTALS])
    earlier = (Window.partitionBy(*ROUTE_KEYS).orderBy("minute")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = by_minute.select(*ROUTE_KEYS, "minute", F.count("*").over(earlier).alias("_minutes"),
                              *[F.try_sum(c).over(earlier).alias(f"_before_{c}") for c in _TOTALS])
    # At one moment, trips come before requests.
    so_far = (Window.partitionBy(*ROUTE_KEYS, "minute").orderBy("at", F.col("request").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    own = line.select("request", *ROUTE_KEYS, "minute", *[F.try_sum(c).over(so_far).alias(c) for c in _TOTALS])
    both = own.where(F.col("request").isNotNull()).join(before, [*ROUTE_KEYS, "minute"])
    return both.select("request.*", *[F.col(k).alias(f"_{k}") for k in ROUTE_KEYS],
                       *[F.try_add(c, F.when(F.col("_minutes") == 0, 0).otherwise(F.col(f"_before_{c}"))).alias(c)
                         for c in _TOTALS])


def report_when_asked(requests: DataFrame, batch_view: DataFrame, totals: DataFrame) -> DataFrame:
    """Each request's averages over its route's batch trips and the live trips received by then.

    ``totals`` come from ``totals_when_asked``.  Requests with a missing or unreadable
    part match no route.
    """
    keys = [f"_{k}" for k in ROUTE_KEYS]
    batch = view_to_units(batch_view).select(*[F.col(k).alias(f"_b{k}") for k in ROUTE_KEYS],
                                             *[F.col(c).alias(f"_b{c}") for c in _TOTALS[1:]])
    joined = split_hot_left_join(totals, batch, [totals[k] for k in keys], [batch[f"_b{k}"] for k in ROUTE_KEYS])
    # A total that is missing though its trips were counted has left 64 bits; it stays missing.
    sums = [(F.coalesce(f"_b{m}_count", F.lit(0)) + F.col(f"{m}_count")).alias(f"{m}_count") for m in MEASURES]
    sums += [F.try_add(F.when(F.coalesce(f"_b{m}_count", F.lit(0)) == 0, 0).otherwise(F.col(f"_b_units_{m}")),
                       F.col(f"_units_{m}")).alias(f"_units_{m}") for m in MEASURES]
    given = ["request_id", "requested_at", *REQUEST_COLUMNS[1:]]
    found = publish_units(joined.select(*given, "live_trips", *sums), keys=[*given, "live_trips"])
    found = found.select(*given, "live_trips", *rounded_averages(found))
    readable = requests["carrier"].isNotNull() & requests["pickup_location"].isNotNull() & \
        requests["dropoff_location"].isNotNull() & request_hour(requests["hour"]).isNotNull()
    rest = requests.where(~readable).select(*given)
    return found.unionByName(rest.withColumn("live_trips", F.lit(0).cast("bigint")), allowMissingColumns=True)
