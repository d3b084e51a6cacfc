"""Trip analytics beside the route-hour view: carrier, hour, day, zone and
borough reports.

Every report is a grouped aggregation with partial (map-side) aggregation, so
hot groups such as the busiest pickup zone cost one row per input partition.
Top-k reports rank with ``row_number() <= k``, which Spark plans as a per-
partition group limit before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import (
    carrier_of,
    cents,
    dollars,
    pickup_hour,
    revenue_cents,
    wait_seconds,
)
from ..operators.enrich import join_zones, with_derived


def _exact_dollars(c):
    """Sum of dollar amounts exact to the cent; NULL when nothing is summed."""
    return dollars(F.try_sum(cents(c)))


def licensed_pickups(trips: DataFrame) -> DataFrame:
    """Trips with a licence and a pickup time, with carrier and hour."""
    return (trips.where(F.col("hvfhs_license_num").isNotNull() & F.col("pickup_datetime").isNotNull())
            .withColumn("carrier", carrier_of("hvfhs_license_num")))


def carrier_hourly_profile(trips: DataFrame) -> DataFrame:
    t = licensed_pickups(trips)
    return (t.groupBy("carrier", pickup_hour().alias("hour_in_day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 dollars(F.try_sum(revenue_cents())).alias("total_revenue"),
                 F.avg(wait_seconds()).alias("avg_wait_seconds"),
                 F.avg("trip_miles").alias("avg_trip_miles")))


def daily_carrier_revenue(trips: DataFrame) -> DataFrame:
    t = licensed_pickups(trips)
    rev = revenue_cents()
    return (t.groupBy("carrier", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count(rev).alias("revenue_trips"),
                 dollars(F.try_sum(rev)).alias("total_revenue"),
                 _exact_dollars("tips").alias("total_tips"),
                 _exact_dollars("driver_pay").alias("total_driver_pay")))


def monthly_carrier_trend(trips: DataFrame) -> DataFrame:
    t = licensed_pickups(trips)
    return (t.groupBy("carrier", F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 dollars(F.try_sum(revenue_cents())).alias("total_revenue"),
                 (F.avg("trip_time") / F.lit(60.0)).alias("avg_trip_time_min")))


def fare_per_mile_by_hour(trips: DataFrame) -> DataFrame:
    t = licensed_pickups(trips).where(
        F.col("base_passenger_fare").isNotNull() & (F.col("trip_miles") > 0) & (F.col("trip_time") > 0))
    fare = dollars(F.try_sum(cents("base_passenger_fare")))
    return (t.groupBy("carrier", pickup_hour().alias("hour_in_day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 (fare / F.sum("trip_miles")).alias("fare_per_mile"),
                 (fare / (F.try_sum("trip_time") / F.lit(60.0))).alias("fare_per_minute")))


def licensed(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("hvfhs_license_num").isNotNull())
            .withColumn("carrier", carrier_of("hvfhs_license_num")))


def shared_ride_match_rate(trips: DataFrame) -> DataFrame:
    req = F.col("shared_request_flag") == "Y"
    both = req & (F.col("shared_match_flag") == "Y")
    out = licensed(trips).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(req, 1)).alias("share_requests"),
        F.count(F.when(both, 1)).alias("share_matches"))
    return out.withColumn("match_rate", F.when(F.col("share_requests") > 0,
                                               F.col("share_matches") / F.col("share_requests")))


def wav_fulfilment(trips: DataFrame) -> DataFrame:
    req = F.col("wav_request_flag") == "Y"
    match = F.col("wav_match_flag") == "Y"
    out = licensed(trips).groupBy("carrier").agg(
        F.count(F.when(req, 1)).alias("wav_requests"),
        F.count(F.when(req & match, 1)).alias("wav_served"),
        F.count(F.when(match & ~F.coalesce(req, F.lit(False)), 1)).alias("wav_unrequested"))
    return out.withColumn("fulfil_rate", F.when(F.col("wav_requests") > 0,
                                                F.col("wav_served") / F.col("wav_requests")))


def revenue_breakdown_by_carrier(trips: DataFrame) -> DataFrame:
    parts = ["base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge",
             "airport_fee", "tips", "driver_pay"]
    return licensed(trips).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("trips"),
        *[_exact_dollars(p).alias(p) for p in parts],
        dollars(F.try_sum(revenue_cents())).alias("total_revenue"))


def on_scene_delay_stats(trips: DataFrame) -> DataFrame:
    t = licensed(trips).where(F.col("on_scene_datetime").isNotNull() & F.col("pickup_datetime").isNotNull())
    delay = (F.unix_micros("pickup_datetime") - F.unix_micros("on_scene_datetime")) / F.lit(1e6)
    return t.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(delay).alias("avg_delay_seconds"),
        F.count(F.when(F.col("on_scene_datetime") > F.col("pickup_datetime"), 1)).alias("after_pickup"))


def base_activity(trips: DataFrame) -> DataFrame:
    disp, orig = F.col("dispatching_base_num"), F.col("originating_base_num")
    return trips.groupBy("dispatching_base_num").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("hvfhs_license_num").alias("licences"),
        F.count(F.when(orig == disp, 1)).alias("same_origin"),
        F.count(F.when(orig.isNotNull() & ~orig.eqNullSafe(disp), 1)).alias("other_origin"),
        F.count(F.when(orig.isNull(), 1)).alias("no_origin"))


def trip_time_consistency(trips: DataFrame) -> DataFrame:
    t = trips.where(F.col("trip_time").isNotNull() & F.col("pickup_datetime").isNotNull()
                    & F.col("dropoff_datetime").isNotNull())
    clock = F.unix_seconds("dropoff_datetime") - F.unix_seconds("pickup_datetime")
    diff = F.abs(F.col("trip_time") - clock)
    return t.groupBy("hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(diff > 60, 1)).alias("off_by_more_than_60s"),
        F.max(diff).alias("max_abs_diff"))


# ---- reports over kept (route-filed) trips -------------------------------

def top_routes_per_carrier(kept: DataFrame, k: int = 10) -> DataFrame:
    routes = kept.groupBy("carrier", "pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("carrier").orderBy(F.desc("trips"), "pickup_zone", "dropoff_zone")
    return (routes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("carrier", "rank", "pickup_zone", "dropoff_zone", "trips"))


def busiest_pickup_zones_by_hour(kept: DataFrame, k: int = 5) -> DataFrame:
    zones = kept.groupBy("hour_in_day", "pickup_zone").agg(F.count(F.lit(1)).alias("trips"))
    hour_total = F.sum("trips").over(Window.partitionBy("hour_in_day"))
    w = Window.partitionBy("hour_in_day").orderBy(F.desc("trips"), "pickup_zone")
    ranked = zones.select("*", F.row_number().over(w).alias("rank"),
                          (F.col("trips") / hour_total).alias("share"))
    return ranked.where(F.col("rank") <= k).select("hour_in_day", "rank", "pickup_zone", "trips", "share")


def carrier_share_by_pickup_zone(kept: DataFrame) -> DataFrame:
    g = kept.groupBy("pickup_zone", "carrier").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("pickup_zone"))
    return g.select("pickup_zone", "carrier", "trips", (F.col("trips") / total).alias("share"))


def route_wait_quantiles(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of wait per carrier and hour.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    hot group never gathers its raw waits in one task; with accuracy 10,000
    the rank error is at most 0.01 % of the group.
    """
    t = kept.where(F.col("wait_time").isNotNull())
    q = F.percentile_approx("wait_time", [0.5, 0.9], accuracy)
    return (t.groupBy("carrier", "hour_in_day")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("carrier", "hour_in_day", "n",
                    F.col("_q")[0].cast("bigint").alias("p50_wait"),
                    F.col("_q")[1].cast("bigint").alias("p90_wait")))


def distinct_routes_approx(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct route-hours per carrier (relative
    standard deviation 1 %), with the exact kept trip count."""
    key = F.xxhash64("pickup_zone", "dropoff_zone", "hour_in_day")
    return kept.groupBy("carrier").agg(
        F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_routes"),
        F.count(F.lit(1)).alias("trips"))


# ---- reports over enriched trips (zone fan-out included) -------------------

def enriched_with_units(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return with_derived(join_zones(trips, zones))


def airport_trip_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    e = enriched_with_units(trips, zones).where(F.col("hvfhs_license_num").isNotNull())
    pu_air = F.coalesce(F.col("pickup_service_zone") == "airport", F.lit(False))
    do_air = F.coalesce(F.col("dropoff_service_zone") == "airport", F.lit(False))
    direction = (F.when(pu_air & do_air, "between_airports")
                 .when(pu_air, "from_airport").when(do_air, "to_airport"))
    e = e.select(carrier_of("hvfhs_license_num").alias("carrier"), direction.alias("direction"),
                 "revenue_cents", "tolls", "airport_fee").where(F.col("direction").isNotNull())
    tolls_known = F.count("tolls")
    return e.groupBy("carrier", "direction").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("revenue_cents") / F.count("revenue_cents") / F.lit(100.0)).alias("avg_revenue"),
        F.when(tolls_known > 0, F.count(F.when(F.col("tolls") > 0, 1)) / tolls_known).alias("toll_share"),
        F.avg("airport_fee").alias("avg_airport_fee"))


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    e = enriched_with_units(trips, zones).where(
        F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
    return e.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        dollars(F.try_sum("revenue_cents")).alias("total_revenue"),
        F.avg("trip_miles").alias("avg_trip_miles"))


def borough_hourly_demand(kept: DataFrame) -> DataFrame:
    """Kept trips per pickup borough and hour of day, with the borough's
    share of that hour's kept trips."""
    g = kept.groupBy("pickup_borough", "hour_in_day").agg(F.count(F.lit(1)).alias("trips"))
    # At most one row per borough in an hour: a dimension-sized window.
    total = F.sum("trips").over(Window.partitionBy("hour_in_day"))
    return g.select("pickup_borough", "hour_in_day", "trips", (F.col("trips") / total).alias("share"))


def layer_time_coverage(batch_trips: DataFrame, speed_trips: DataFrame) -> DataFrame:
    """Per layer: trips, the pickup-time range, and how many of its trips fall
    inside the other layer's pickup range (gaps and overlaps at hand-over)."""
    def span(df):
        r = df.agg(F.min("pickup_datetime"), F.max("pickup_datetime")).first()
        return r[0], r[1]
    ranges = {"batch": span(batch_trips), "speed": span(speed_trips)}
    parts = None
    for layer, df, other in (("batch", batch_trips, "speed"), ("speed", speed_trips, "batch")):
        lo, hi = ranges[other]
        inside = (F.col("pickup_datetime").between(F.lit(lo), F.lit(hi)) if lo is not None
                  else F.lit(False))
        part = df.agg(F.count(F.lit(1)).alias("trips"),
                      F.min("pickup_datetime").alias("first_pickup"),
                      F.max("pickup_datetime").alias("last_pickup"),
                      F.count(F.when(inside, 1)).alias("inside_other_layer"))
        part = part.select(F.lit(layer).alias("layer"), "*")
        parts = part if parts is None else parts.unionByName(part)
    return parts
