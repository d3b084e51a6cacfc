"""Report jobs that look beyond one route at one time: as asked, with fallback, and with open choices."""

from pyspark.sql import DataFrame, SparkSession

from ..operators import as_of, coarser
from ..operators.enrich import kept_trips
from ..operators.messages import typed_messages
from ..schemas import ROUTE_KEYS
from ..session import ensure_utc, new_run_dir
from ..sinks.tables import overwrite_table
from ..sources.tables import read_feed, read_requests, read_trips, read_zones
from .batch import route_hourly_of
from .serving import MERGE_LAYERS_SQL, ROUNDED_COLS_SQL, stored_layers
from .speed import TYPED_FEED_SQL
from .sql_common import ROUTE_VIEW_SQL, kept_sql


def report_when_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report as it stood when it was asked for: all batch trips and the live trips received by then."""
    ensure_utc(spark)
    zones, requests, folder = read_zones(spark, data_dir), read_requests(spark, data_dir), new_run_dir(spark, "as_of")
    live = kept_trips(typed_messages(read_feed(spark, data_dir), keep=["broker_time"]), zones)
    as_of.timeline(requests, live).write.parquet(f"{folder}/timeline")
    as_of.totals_when_asked(spark.read.parquet(f"{folder}/timeline")).write.parquet(f"{folder}/totals")
    batch = route_hourly_of(read_trips(spark, data_dir), zones)
    batch.write.parquet(f"{folder}/batch")
    return as_of.report_when_asked(requests, spark.read.parquet(f"{folder}/batch"), spark.read.parquet(f"{folder}/totals"))


def report_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's report, or the next coarser average where its route has no trips."""
    return coarser.report_with_fallback(read_requests(spark, data_dir), stored_layers(spark, data_dir))


def report_open_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report for every way to leave some of its choices open, stored as a table sorted by them."""
    report = coarser.report_open_choices(stored_layers(spark, data_dir))
    return overwrite_table(report, "report_open_choices", new_run_dir(spark, "report_open_choices"), sort_keys=ROUTE_KEYS)


# ---- SQL stating each result (checked on DuckDB by the tests) ----

_MONEY = ["congestion_surcharge", "tolls", "revenue"]
_TOTALS = ", ".join(
    [f"SUM({m}_count)::BIGINT AS {m}_count, SUM(CAST(total_{m} AS DECIMAL(18,2)))::DOUBLE AS total_{m}" for m in _MONEY]
    + [f"SUM({m}_count)::BIGINT AS {m}_count, SUM(total_{m})::BIGINT AS total_{m}" for m in ("trip_time", "wait_time")])

_UNITS = {"congestion_surcharge": "CAST(congestion_surcharge AS DECIMAL(18,2))", "tolls": "CAST(tolls AS DECIMAL(18,2))",
          "revenue": "revenue_dec", "trip_time": "trip_time", "wait_time": "wait_time"}
_LIVE = ", ".join(f"COUNT({v})::BIGINT AS {m}_count, SUM({v})::DOUBLE AS total_{m}" for m, v in _UNITS.items())

REPORT_WHEN_ASKED_SQL = f"""
WITH live AS ({kept_sql(f"({TYPED_FEED_SQL})")}),
received AS (
  SELECT r.request_id, COUNT(l.carrier) AS live_trips, {_LIVE}
  FROM (SELECT request_id, requested_at, carrier AS c, pickup_location AS p, dropoff_location AS d, hour AS h FROM route_requests) r
  JOIN live l ON r.c = l.carrier AND r.p = l.pickup_zone AND r.d = l.dropoff_zone AND r.h = CAST(l.hour_in_day AS VARCHAR)
   AND l.broker_time <= r.requested_at GROUP BY 1),
known AS (
  SELECT r.request_id, v.* EXCLUDE (carrier, pickup_zone, dropoff_zone, hour_in_day)
  FROM route_requests r JOIN ({ROUTE_VIEW_SQL}) v ON r.carrier = v.carrier AND r.pickup_location = v.pickup_zone
   AND r.dropoff_location = v.dropoff_zone AND r.hour = CAST(v.hour_in_day AS VARCHAR)),
summed AS (SELECT request_id, {_TOTALS} FROM (
  SELECT * FROM known UNION ALL BY NAME SELECT * EXCLUDE (live_trips) FROM received) GROUP BY 1)
SELECT r.request_id, r.requested_at, r.carrier, r.pickup_location, r.dropoff_location, r.hour,
       COALESCE(live_trips, 0) AS live_trips, {ROUNDED_COLS_SQL}
FROM route_requests r LEFT JOIN summed b ON b.request_id = r.request_id
LEFT JOIN (SELECT request_id, live_trips FROM received) x ON x.request_id = r.request_id
"""

_PARTS = ["carrier", "pickup_zone", "dropoff_zone", "hour_in_day"]
_GIVEN = ["r.carrier", "r.pickup_location", "r.dropoff_location", "r.hour"]


def _fallback_sql() -> str:
    levels = []
    for n in range(1, 5):
        same = " AND ".join(f"{g} = CAST(m.{p} AS VARCHAR)" for g, p in zip(_GIVEN[:n], _PARTS))
        levels.append(f"SELECT r.request_id, {n} AS matched_parts, {_TOTALS} FROM route_requests r JOIN m ON {same} GROUP BY 1")
    return f"""
WITH m AS MATERIALIZED ({MERGE_LAYERS_SQL}),
best AS (SELECT * FROM ({" UNION ALL ".join(levels)}) QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY matched_parts DESC) = 1)
SELECT r.request_id, carrier, pickup_location, dropoff_location, hour, COALESCE(matched_parts, 0) AS matched_parts, {ROUNDED_COLS_SQL}
FROM route_requests r LEFT JOIN best b ON b.request_id = r.request_id"""


REPORT_WITH_FALLBACK_SQL = _fallback_sql()

REPORT_OPEN_CHOICES_SQL = f"""
SELECT carrier, pickup_zone, dropoff_zone, hour_in_day, revenue_count AS priced_trips, {ROUNDED_COLS_SQL}
FROM (SELECT carrier, pickup_zone, dropoff_zone, hour_in_day, {_TOTALS} FROM ({MERGE_LAYERS_SQL}) m
      GROUP BY CUBE (carrier, pickup_zone, dropoff_zone, hour_in_day)) t
"""
