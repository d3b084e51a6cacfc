"""Serving jobs: merge the layers and answer report requests.

The batch layer is the route-hour view of the trip table; the speed layer is
the same summary over the live feed, computed by the speed layer's own
transform.  Both are merged by summed counts and totals, so a report does not
depend on where trips are split between the layers.
"""

from pyspark.sql import DataFrame, SparkSession

from ..operators import aggregate as agg
from ..operators import serving as sv
from ..operators.audits import cells_to_summary
from ..rules import COMPAT
from ..session import ensure_utc, new_run_dir
from ..sinks.tables import overwrite_table, read_newest
from ..sources.tables import read_cells, read_feed, read_requests, read_trips, read_zones
from ..streaming.keyed_table import KeyedSummaryTable
from ..streaming.speed_layer import VIEW_SCHEMA, compat_speed_summary, speed_summary
from .batch import route_hourly_of
from .speed import SPEED_LAYER_SUMMARY_SQL, SPEED_SUMMARY_COMPAT_SQL
from .batch import ROUTE_HOURLY_COMPAT_SQL
from .sql_common import ROUTE_VIEW_SQL
from ..schemas import ROUTE_KEYS


def layers(spark: SparkSession, data_dir: str):
    """(batch view, speed view) of a data folder."""
    ensure_utc(spark)
    zones = read_zones(spark, data_dir)
    return (route_hourly_of(read_trips(spark, data_dir), zones),
            speed_summary(read_feed(spark, data_dir), zones))


def merged_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.merge_layers(*layers(spark, data_dir))


def stored_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged summary, stored first: a report looks it up more than once, but reads the trips once."""
    path = new_run_dir(spark, "merged_layers")
    merged_layers(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def published_layers(spark: SparkSession, batch_root: str, speed_root: str, prefix: str = "batch") -> DataFrame:
    """The merge of the summaries that the batch build and the speed layer have stored."""
    ensure_utc(spark)
    batch = read_newest(spark, batch_root, f"{prefix}_route_summary").drop("hourly_route")
    return agg.merge_layers(batch, KeyedSummaryTable(speed_root, ROUTE_KEYS, VIEW_SCHEMA).read(spark))


def merge_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: summed counts and totals of both layers, with layer flags."""
    return merged_layers(spark, data_dir)


def route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report request answered with its route's five merged averages."""
    return sv.route_report(read_requests(spark, data_dir), stored_layers(spark, data_dir))


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's averages as five labelled rows."""
    return sv.report_rows(route_report(spark, data_dir))


def all_routes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged report for every route, written as a table sorted by key."""
    report = sv.all_routes_report(merged_layers(spark, data_dir))
    return overwrite_table(report, "all_routes_report",
                           new_run_dir(spark, "all_routes_report"), sort_keys=ROUTE_KEYS)


def lookup_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published batch summary rows for a whole table of requests, one pass."""
    from .batch import batch_layer_build
    summary = batch_layer_build(spark, data_dir)
    return sv.lookup_routes(summary, read_requests(spark, data_dir))


def layer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, routes held only by batch, only by speed, or by both."""
    return sv.layer_overlap(merged_layers(spark, data_dir))


def request_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request day, requests found in each layer, either, or typed badly."""
    return sv.request_hit_rate(read_requests(spark, data_dir), stored_layers(spark, data_dir))


def route_report_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report averages merged as the legacy serving layer did."""
    ensure_utc(spark)
    zones = read_zones(spark, data_dir)
    batch = route_hourly_of(read_trips(spark, data_dir), zones, COMPAT)
    speed = compat_speed_summary(read_feed(spark, data_dir), zones)
    return sv.route_report_compat(read_requests(spark, data_dir), batch, speed)


def summary_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compatible batch summary as 8-byte counter cells for a wide-column store."""
    ensure_utc(spark)
    compat = route_hourly_of(read_trips(spark, data_dir), read_zones(spark, data_dir), COMPAT)
    return sv.summary_to_cells(compat)


def reconcile_store_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported speed counters against counters recomputed from the feed."""
    ensure_utc(spark)
    stored = cells_to_summary(read_cells(spark, data_dir))
    recomputed = compat_speed_summary(read_feed(spark, data_dir), read_zones(spark, data_dir))
    return sv.reconcile(stored, recomputed)


# ---- SQL stating each result (checked on DuckDB by the tests) ----

_MEASURES = ["congestion_surcharge", "tolls", "revenue", "trip_time", "wait_time"]

MERGE_LAYERS_SQL = f"""
WITH u AS (SELECT *, true AS in_batch, false AS in_speed FROM ({ROUTE_VIEW_SQL}) b
           UNION ALL SELECT *, false, true FROM ({SPEED_LAYER_SUMMARY_SQL}) s)
SELECT carrier, pickup_zone, dropoff_zone, hour_in_day, bool_or(in_batch) AS in_batch, bool_or(in_speed) AS in_speed,
       CAST(SUM(congestion_surcharge_count) AS BIGINT) AS congestion_surcharge_count,
       CAST(SUM(CAST(total_congestion_surcharge AS DECIMAL(18,2))) AS DOUBLE) AS total_congestion_surcharge,
       CAST(SUM(tolls_count) AS BIGINT) AS tolls_count,
       CAST(SUM(CAST(total_tolls AS DECIMAL(18,2))) AS DOUBLE) AS total_tolls,
       CAST(SUM(revenue_count) AS BIGINT) AS revenue_count,
       CAST(SUM(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(SUM(trip_time_count) AS BIGINT) AS trip_time_count,
       CAST(SUM(total_trip_time) AS BIGINT) AS total_trip_time,
       CAST(SUM(wait_time_count) AS BIGINT) AS wait_time_count,
       CAST(SUM(total_wait_time) AS DOUBLE) AS total_wait_time
FROM u GROUP BY 1, 2, 3, 4
"""


def _rounded_sql(m: str) -> str:
    n = f"{m}_count"
    if m in ("congestion_surcharge", "tolls", "revenue"):
        num, den = f"CAST(round(total_{m} * 100) AS HUGEINT)", f"CAST({n} AS HUGEINT)"
    else:
        num, den = f"CAST(total_{m} AS HUGEINT) * 5", f"CAST({n} AS HUGEINT) * 3"
    return (f"CASE WHEN {n} > 0 THEN sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})) / 100.0 END")


_AVG_NAMES = ["avg_congestion_surcharge", "avg_tolls", "avg_price", "avg_trip_time_min", "avg_wait_time_min"]
ROUNDED_COLS_SQL = ", ".join(f"{_rounded_sql(m)} AS {a}" for m, a in zip(_MEASURES, _AVG_NAMES))

ROUTE_REPORT_SQL = f"""
SELECT r.request_id, r.carrier, r.pickup_location, r.dropoff_location, r.hour, {ROUNDED_COLS_SQL}
FROM route_requests r LEFT JOIN ({MERGE_LAYERS_SQL}) m
  ON r.carrier = m.carrier AND r.pickup_location = m.pickup_zone AND r.dropoff_location = m.dropoff_zone
 AND r.hour = CAST(m.hour_in_day AS VARCHAR)
"""

ALL_ROUTES_REPORT_SQL = f"""
SELECT carrier, pickup_zone, dropoff_zone, hour_in_day, {ROUNDED_COLS_SQL} FROM ({MERGE_LAYERS_SQL}) m
"""

_LABELS = [("Congestion Surcharge", "avg_congestion_surcharge"), ("Tolls", "avg_tolls"), ("Price", "avg_price"),
           ("Trip Time (minutes)", "avg_trip_time_min"), ("Wait Time (minutes)", "avg_wait_time_min")]

REPORT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT request_id, '{label}' AS label, {col} AS value FROM ({ROUTE_REPORT_SQL}) rr"
    for label, col in _LABELS)

LOOKUP_ROUTES_SQL = f"""
SELECT concat_ws('|', carrier, pickup_zone, dropoff_zone, CAST(hour_in_day AS VARCHAR)) AS hourly_route, *
FROM ({ROUTE_VIEW_SQL}) v
WHERE EXISTS (SELECT 1 FROM route_requests r WHERE r.carrier = v.carrier AND r.pickup_location = v.pickup_zone
              AND r.dropoff_location = v.dropoff_zone AND r.hour = CAST(v.hour_in_day AS VARCHAR))
"""

LAYER_OVERLAP_SQL = f"""
SELECT carrier, COUNT(*) FILTER (WHERE in_batch AND NOT in_speed) AS batch_only,
       COUNT(*) FILTER (WHERE in_speed AND NOT in_batch) AS speed_only,
       COUNT(*) FILTER (WHERE in_batch AND in_speed) AS both
FROM ({MERGE_LAYERS_SQL}) m GROUP BY 1
"""

REQUEST_HIT_RATE_SQL = f"""
SELECT CAST(r.requested_at AT TIME ZONE 'UTC' AS DATE) AS request_date, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE m.in_batch) AS found_batch,
       COUNT(*) FILTER (WHERE m.in_speed) AS found_speed,
       COUNT(*) FILTER (WHERE m.in_batch OR m.in_speed) AS found_either,
       COUNT(*) FILTER (WHERE NOT COALESCE(regexp_full_match(r.hour, '[0-9]|1[0-9]|2[0-3]'), false)) AS malformed_hour
FROM route_requests r LEFT JOIN ({MERGE_LAYERS_SQL}) m
  ON r.carrier = m.carrier AND r.pickup_location = m.pickup_zone AND r.dropoff_location = m.dropoff_zone
 AND r.hour = CAST(m.hour_in_day AS VARCHAR)
GROUP BY 1
"""


def _compat_layer_sql(src: str, layer: int) -> str:
    cols = ", ".join(f"CASE WHEN {m}_count > 0 THEN total_{m} ELSE total_{m} * 0 END::HUGEINT AS t_{m}, "
                     f"greatest({m}_count, 1)::HUGEINT AS n_{m}" for m in _MEASURES)
    return f"SELECT hourly_route, {layer} AS layer, {cols} FROM ({src}) l"


def _exact_mean_sql(m: str, divisor: int) -> str:
    """The mean of one or two layers' exact averages, rounded half away from zero to two decimals."""
    top = f"CASE WHEN layers_{m} = 1 THEN t_{m} ELSE t0_{m} * n1_{m} + t1_{m} * n0_{m} END"
    bottom = f"{divisor} * CASE WHEN layers_{m} = 1 THEN n_{m} ELSE 2 * n0_{m} * n1_{m} END"
    return f"sign({top}) * ((abs({top}) * 200 + {bottom}) // (2 * ({bottom}))) / 100.0"


_PER_LAYER_SQL = ", ".join(
    f"COUNT(t_{m}) AS layers_{m}, MAX(t_{m}) AS t_{m}, MAX(n_{m}) FILTER (t_{m} IS NOT NULL) AS n_{m}, " + ", ".join(
        f"MAX({x}_{m}) FILTER (layer = {k}) AS {x}{k}_{m}" for x in "tn" for k in (0, 1)) for m in _MEASURES)

ROUTE_REPORT_COMPAT_SQL = f"""
WITH per_key AS (
  SELECT hourly_route, {_PER_LAYER_SQL}
  FROM ({_compat_layer_sql(ROUTE_HOURLY_COMPAT_SQL, 0)} UNION ALL {_compat_layer_sql(SPEED_SUMMARY_COMPAT_SQL, 1)}) u
  GROUP BY 1)
SELECT r.request_id, r.carrier, r.pickup_location, r.dropoff_location, r.hour,
       {_exact_mean_sql("congestion_surcharge", 1)} AS avg_congestion_surcharge,
       {_exact_mean_sql("tolls", 1)} AS avg_tolls,
       {_exact_mean_sql("revenue", 1)} AS avg_price,
       {_exact_mean_sql("trip_time", 60)} AS avg_trip_time_min,
       {_exact_mean_sql("wait_time", 60)} AS avg_wait_time_min
FROM route_requests r LEFT JOIN per_key k
  ON concat_ws('|', COALESCE(r.carrier, 'null'), COALESCE(r.pickup_location, 'null'),
               COALESCE(r.dropoff_location, 'null'), COALESCE(r.hour, 'null')) = k.hourly_route
"""

_SIGNED_BE = ("(CASE WHEN octet_length({v}) = 8 THEN (CAST('0x' || hex({v}) AS UBIGINT)::HUGEINT"
              " - CASE WHEN CAST('0x' || hex({v}) AS UBIGINT) >= 9223372036854775808"
              " THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT END)")

_COUNTERS = [c for m in _MEASURES for c in (f"{m}_count", f"total_{m}")]

RECONCILE_STORE_WITH_FEED_SQL = f"""
WITH latest AS (SELECT row_key, qualifier, arg_max(cell_value, version_ts) AS v FROM store_cells GROUP BY 1, 2),
stored AS (SELECT row_key AS hourly_route, replace(qualifier, 'stats:', '') AS counter, {_SIGNED_BE.format(v="v")} AS value
           FROM latest WHERE qualifier IN ({", ".join(f"'stats:{c}'" for c in _COUNTERS)})),
recomputed AS (SELECT hourly_route, counter, value FROM ({SPEED_SUMMARY_COMPAT_SQL}) s
               UNPIVOT (value FOR counter IN ({", ".join(_COUNTERS)}))),
u AS (SELECT hourly_route, counter, value AS stored, NULL::BIGINT AS recomputed FROM stored WHERE value IS NOT NULL
      UNION ALL SELECT hourly_route, counter, NULL, value FROM recomputed WHERE value IS NOT NULL)
SELECT hourly_route, counter, MAX(stored) AS stored, MAX(recomputed) AS recomputed FROM u
GROUP BY 1, 2 HAVING MAX(stored) IS DISTINCT FROM MAX(recomputed)
"""


def route_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five merged averages per route and UTC pickup month, over the
    batch trips and the feed trips together, to see routes drift over the
    year beside the pooled report."""
    from pyspark.sql import functions as F
    from ..operators.enrich import kept_trips
    from ..operators.messages import typed_messages
    from ..schemas import TRIP_COLUMNS
    ensure_utc(spark)
    zones = read_zones(spark, data_dir)
    trips = read_trips(spark, data_dir).unionByName(
        typed_messages(read_feed(spark, data_dir)).select(*TRIP_COLUMNS))
    kept = kept_trips(trips, zones).withColumn(
        "pickup_month", F.trunc(F.to_date("pickup_datetime"), "month"))
    keys = ROUTE_KEYS + ["pickup_month"]
    view = agg.publish_units(agg.raw_summary(kept, keys=keys), keys=keys)
    return view.select(*keys, *sv.rounded_averages(view))


def _monthly_sql() -> str:
    from .speed import _ALL_TRIPS_SQL
    from .sql_common import VIEW_MEASURES_SQL, kept_sql
    view = f"""
SELECT carrier, pickup_zone, dropoff_zone, hour_in_day,
       CAST(date_trunc('month', pickup_datetime AT TIME ZONE 'UTC') AS DATE) AS pickup_month, {VIEW_MEASURES_SQL}
FROM ({kept_sql(_ALL_TRIPS_SQL)}) k GROUP BY 1, 2, 3, 4, 5"""
    return f"SELECT carrier, pickup_zone, dropoff_zone, hour_in_day, pickup_month, {ROUNDED_COLS_SQL} FROM ({view}) v"


ROUTE_MONTHLY_REPORT_SQL = _monthly_sql()


SUMMARY_TO_CELLS_SQL = f"""
SELECT hourly_route AS row_key, 'stats:' || counter AS column_name,
       from_hex(lpad(hex(CAST(value AS BIGINT)), 16, '0')) AS cell
FROM ({ROUTE_HOURLY_COMPAT_SQL}) s
UNPIVOT (value FOR counter IN ({", ".join(_COUNTERS)}))
WHERE value IS NOT NULL
"""
