"""Batch layer jobs: enrichment, the route-hour view and its publication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import route_key
from ..operators import aggregate as agg
from ..operators.enrich import enrich, kept_trips
from ..rules import COMPAT, UNIFIED
from ..schemas import ROUTE_KEYS
from ..session import ensure_utc, new_run_dir, unique_name
from ..sinks.tables import overwrite_table, publish_keyed
from ..sources.tables import read_trips, read_zones
from .sql_common import ENRICHED_SQL, KEPT_SQL, ROUTE_VIEW_SQL

DEFAULT_INCREMENT_CUT = "2022-07-01 00:00:00"


def route_hourly_of(trips: DataFrame, zones: DataFrame, profile=UNIFIED) -> DataFrame:
    """The route-hour view of any trip DataFrame (batch or streaming)."""
    return agg.route_hourly(kept_trips(trips, zones), profile)


def build_batch_layer(spark: SparkSession, trips: DataFrame, zones: DataFrame,
                      out_root: str, prefix: str = "batch", rebuild: bool = True) -> DataFrame:
    """Build the batch layer end to end.

    1. Store the enriched trips as a Parquet table, replacing earlier ones.
    2. Aggregate the route-hour view from the stored trips and store it,
       replacing it.
    3. Publish the summary keyed by route, sorted by key: a full rebuild
       replaces the whole summary, so a rerun on the same input changes
       nothing; with ``rebuild=False`` rows of routes present in ``trips``
       replace their old rows and other routes stay.
    Returns the published summary.
    """
    ensure_utc(spark)
    enriched = overwrite_table(enrich(trips, zones), f"{prefix}_enriched_trips", out_root)
    kept = enriched.where(F.col("hvfhs_license_num").isNotNull()
                          & F.col("pickup_zone").isNotNull()
                          & F.col("dropoff_zone").isNotNull()
                          & F.col("hour_in_day").isNotNull())
    view = agg.publish_units(_raw_from_enriched(kept))
    view = overwrite_table(view, f"{prefix}_route_hourly", out_root, fmt="orc")
    summary = view.select(route_key(*ROUTE_KEYS).alias("hourly_route"), *view.columns)
    return publish_keyed(summary, f"{prefix}_route_summary", out_root, ROUTE_KEYS, rebuild=rebuild)


def _raw_from_enriched(kept: DataFrame) -> DataFrame:
    from ..functions.measures import carrier_of, cents
    k = kept.select("*", carrier_of("hvfhs_license_num").alias("carrier"),
                    cents("revenue").alias("revenue_cents"))
    return agg.raw_summary(k)


# ---- registered jobs -------------------------------------------------------

def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip joined to its pickup and dropoff zones, with hour of day,
    revenue and wait time; stored as a Parquet table replacing earlier runs."""
    ensure_utc(spark)
    e = enrich(read_trips(spark, data_dir), read_zones(spark, data_dir))
    return overwrite_table(e, "fhv_enriched_trips", new_run_dir(spark, "enriched_trips"))


def route_hourly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core batch view, stored as a columnar table replacing its contents."""
    ensure_utc(spark)
    view = route_hourly_of(read_trips(spark, data_dir), read_zones(spark, data_dir))
    return overwrite_table(view, "route_hourly", new_run_dir(spark, "route_hourly"), fmt="orc")


def route_hourly_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch summary under the legacy store's arithmetic (counts of all
    trips, totals truncated to whole units after summing)."""
    ensure_utc(spark)
    return route_hourly_of(read_trips(spark, data_dir), read_zones(spark, data_dir), COMPAT)


def route_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the five averages of the batch view alone."""
    ensure_utc(spark)
    return agg.route_averages(route_hourly_of(read_trips(spark, data_dir), read_zones(spark, data_dir)))


def batch_layer_build(spark: SparkSession, data_dir: str, out_root: str | None = None,
                      prefix: str = "batch") -> DataFrame:
    """Enrich, aggregate and publish the batch summary from the data folder
    into ``out_root`` (a fresh folder under the storage root by default)."""
    ensure_utc(spark)
    return build_batch_layer(spark, read_trips(spark, data_dir), read_zones(spark, data_dir),
                             out_root or new_run_dir(spark, "batch_layer"), prefix)


def fold_new_trips(spark: SparkSession, view_table: str, new_trips: DataFrame,
                   zones: DataFrame, out_root: str) -> DataFrame:
    """Fold newly landed trips into a stored route-hour view.

    Only the new trips and the stored view are read; the updated view is
    written as a new version and the table repointed in one catalog step.
    """
    ensure_utc(spark)
    current = spark.table(view_table)
    updated = agg.add_views(current, route_hourly_of(new_trips, zones))
    return overwrite_table(updated, view_table, out_root, fmt="orc")


def incremental_view_update(spark: SparkSession, data_dir: str,
                            cut: str = DEFAULT_INCREMENT_CUT) -> DataFrame:
    """Build the view from trips before ``cut``, then fold in the trips at or
    after it; the result equals the view over all trips."""
    ensure_utc(spark)
    root = new_run_dir(spark, "incremental_view")
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    cut_ts = F.to_timestamp(F.lit(cut))
    table = unique_name("route_hourly_incremental")
    overwrite_table(route_hourly_of(trips.where(F.col("pickup_datetime") < cut_ts), zones),
                    table, root, fmt="orc")
    new = trips.where(F.col("pickup_datetime") >= cut_ts)
    return fold_new_trips(spark, table, new, zones, root)


# ---- SQL stating each result (checked on DuckDB by the tests) ----


_TRIP_COLS_SQL = ", ".join(
    ["hvfhs_license_num", "dispatching_base_num", "originating_base_num", "request_datetime",
     "on_scene_datetime", "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid",
     "trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax",
     "congestion_surcharge", "airport_fee", "tips", "driver_pay", "shared_request_flag",
     "shared_match_flag", "access_a_ride_flag", "wav_request_flag", "wav_match_flag"])

ENRICH_TRIPS_SQL = f"""
SELECT {_TRIP_COLS_SQL}, pickup_borough, pickup_zone, pickup_service_zone,
       dropoff_borough, dropoff_zone, dropoff_service_zone, hour_in_day,
       CAST(revenue_dec AS DOUBLE) AS revenue, wait_time
FROM ({ENRICHED_SQL}) e
"""

ROUTE_HOURLY_VIEW_SQL = ROUTE_VIEW_SQL

ROUTE_HOURLY_COMPAT_SQL = f"""
SELECT concat_ws('|', carrier, pickup_zone, dropoff_zone, CAST(hour_in_day AS VARCHAR)) AS hourly_route,
       carrier, pickup_zone, dropoff_zone, hour_in_day,
       COUNT(*) AS congestion_surcharge_count,
       CAST(trunc(SUM(CAST(congestion_surcharge AS DECIMAL(18,2)))) AS BIGINT) AS total_congestion_surcharge,
       COUNT(*) AS tolls_count,
       CAST(trunc(SUM(CAST(tolls AS DECIMAL(18,2)))) AS BIGINT) AS total_tolls,
       COUNT(*) AS revenue_count,
       CAST(trunc(SUM(revenue_dec)) AS BIGINT) AS total_revenue,
       COUNT(*) AS trip_time_count,
       CAST(SUM(trip_time) AS BIGINT) AS total_trip_time,
       COUNT(*) AS wait_time_count,
       CAST(SUM(wait_time) AS BIGINT) AS total_wait_time
FROM ({KEPT_SQL}) k
GROUP BY carrier, pickup_zone, dropoff_zone, hour_in_day
"""

ROUTE_AVERAGES_SQL = f"""
SELECT carrier, pickup_zone, dropoff_zone, hour_in_day,
       CASE WHEN congestion_surcharge_count > 0 THEN total_congestion_surcharge / congestion_surcharge_count END AS avg_congestion_surcharge,
       CASE WHEN tolls_count > 0 THEN total_tolls / tolls_count END AS avg_tolls,
       CASE WHEN revenue_count > 0 THEN total_revenue / revenue_count END AS avg_price,
       CASE WHEN trip_time_count > 0 THEN total_trip_time / trip_time_count / 60.0 END AS avg_trip_time_min,
       CASE WHEN wait_time_count > 0 THEN total_wait_time / wait_time_count / 60.0 END AS avg_wait_time_min
FROM ({ROUTE_VIEW_SQL}) v
"""

BATCH_LAYER_BUILD_SQL = f"""
SELECT concat_ws('|', carrier, pickup_zone, dropoff_zone, CAST(hour_in_day AS VARCHAR)) AS hourly_route, *
FROM ({ROUTE_VIEW_SQL}) v
"""

INCREMENTAL_VIEW_UPDATE_SQL = ROUTE_VIEW_SQL
