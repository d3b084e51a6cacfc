"""Data-quality and audit jobs over trips, zones, requests and store cells."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import audits as au
from ..operators import dimensions as dims
from ..session import ensure_utc
from ..sources.tables import read_cells, read_requests, read_trips, read_zones
from ..sinks.tables import point_table, publish_keyed, write_version
from ..session import new_run_dir
from ..schemas import TRIP_COLUMNS
from .sql_common import REVENUE_DEC_SQL

_ZONE_NUM_SQL = ("CASE WHEN regexp_full_match(trim(locationid), '[0-9]+') "
                 "THEN TRY_CAST(trim(locationid) AS BIGINT) END")
_NAMED_IDS_SQL = f"SELECT DISTINCT {_ZONE_NUM_SQL} AS zone_id FROM zone_lookup WHERE zone IS NOT NULL AND {_ZONE_NUM_SQL} IS NOT NULL"


def trip_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips failing each of eleven data checks, before a rebuild."""
    ensure_utc(spark)
    return au.trip_quality_summary(read_trips(spark, data_dir), read_zones(spark, data_dir))


TRIP_QUALITY_SUMMARY_SQL = f"""
WITH t AS (
  SELECT tr.*, pu.zone_id AS pu_ok, dz.zone_id AS do_ok FROM trip_records tr
  LEFT JOIN ({_NAMED_IDS_SQL}) pu ON tr.pulocationid = pu.zone_id
  LEFT JOIN ({_NAMED_IDS_SQL}) dz ON tr.dolocationid = dz.zone_id),
c AS (SELECT COUNT(*) AS total,
  COUNT(*) FILTER (WHERE hvfhs_license_num IS NULL) AS null_licence,
  COUNT(*) FILTER (WHERE hvfhs_license_num IS NOT NULL AND hvfhs_license_num NOT IN ('HV0002','HV0003','HV0004','HV0005')) AS unknown_licence,
  COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup_time,
  COUNT(*) FILTER (WHERE pickup_datetime IS NOT NULL AND year(pickup_datetime AT TIME ZONE 'UTC') <> 2022) AS pickup_outside_2022,
  COUNT(*) FILTER (WHERE pu_ok IS NULL) AS unmatched_pickup_zone,
  COUNT(*) FILTER (WHERE do_ok IS NULL) AS unmatched_dropoff_zone,
  COUNT(*) FILTER (WHERE request_datetime > pickup_datetime) AS negative_wait,
  COUNT(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS dropoff_before_pickup,
  COUNT(*) FILTER (WHERE {REVENUE_DEC_SQL} IS NULL) AS null_revenue_part,
  COUNT(*) FILTER (WHERE base_passenger_fare < 0) AS negative_fare,
  COUNT(*) FILTER (WHERE trip_time = 0) AS zero_trip_time
  FROM t)
SELECT check_name, failing, total FROM c
UNPIVOT (failing FOR check_name IN (null_licence, unknown_licence, null_pickup_time, pickup_outside_2022,
  unmatched_pickup_zone, unmatched_dropoff_zone, negative_wait, dropoff_before_pickup,
  null_revenue_part, negative_fare, zero_trip_time))
"""


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip once; usable ones are stored as the clean trip table, the others in quarantine with their failed checks."""
    ensure_utc(spark)
    checked = au.clean_trips(read_trips(spark, data_dir), read_zones(spark, data_dir))
    path = write_version(checked, new_run_dir(spark, "clean_trips"), "clean_trips", partition_by=["usable"])
    schema = checked.drop("usable").schema
    point_table(spark, "clean_trips", f"{path}/usable=true", schema=schema)
    point_table(spark, "unusable_trips", f"{path}/usable=false", schema=schema)
    return spark.read.schema(checked.schema).parquet(path).select(*checked.columns)


_FAILED_SQL = {
    "null_licence": "hvfhs_license_num IS NULL",
    "unknown_licence": "hvfhs_license_num NOT IN ('HV0002','HV0003','HV0004','HV0005')",
    "null_pickup_time": "pickup_datetime IS NULL",
    "pickup_outside_2022": "year(pickup_datetime AT TIME ZONE 'UTC') <> 2022",
    "unmatched_pickup_zone": f"pulocationid IS NULL OR pulocationid NOT IN ({_NAMED_IDS_SQL})",
    "unmatched_dropoff_zone": f"dolocationid IS NULL OR dolocationid NOT IN ({_NAMED_IDS_SQL})",
    "negative_wait": "request_datetime > pickup_datetime",
    "dropoff_before_pickup": "dropoff_datetime < pickup_datetime",
    "null_revenue_part": f"{REVENUE_DEC_SQL} IS NULL",
    "negative_fare": "base_passenger_fare < 0",
    "zero_trip_time": "trip_time = 0",
}

CLEAN_TRIPS_SQL = f"""
SELECT {", ".join(TRIP_COLUMNS)}, copies,
       hvfhs_license_num IS NOT NULL AND pickup_datetime IS NOT NULL
       AND coalesce(pulocationid IN ({_NAMED_IDS_SQL}), false) AND coalesce(dolocationid IN ({_NAMED_IDS_SQL}), false) AS usable,
       concat_ws(',', {", ".join(f"CASE WHEN {c} THEN '{name}' END" for name, c in _FAILED_SQL.items())}) AS failed_checks
FROM (SELECT {", ".join(TRIP_COLUMNS)}, COUNT(*) AS copies FROM trip_records GROUP BY ALL) t
"""


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip zone ids matching no named zone, per role."""
    return au.unmatched_zone_ids(read_trips(spark, data_dir), read_zones(spark, data_dir))


UNMATCHED_ZONE_IDS_SQL = f"""
SELECT role, zone_id, COUNT(*) AS trips FROM (
  SELECT 'pickup' AS role, pulocationid AS zone_id FROM trip_records
  UNION ALL SELECT 'dropoff', dolocationid FROM trip_records)
WHERE zone_id IS NOT NULL AND zone_id NOT IN ({_NAMED_IDS_SQL})
GROUP BY 1, 2
"""


def zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, dropoffs and pickup share per zone id, to expose skew."""
    return au.zone_activity(read_trips(spark, data_dir), read_zones(spark, data_dir))


ZONE_ACTIVITY_SQL = f"""
WITH g AS (
  SELECT zone_id, SUM(pu) AS pickups, SUM(dz) AS dropoffs FROM (
    SELECT pulocationid AS zone_id, 1 AS pu, 0 AS dz FROM trip_records
    UNION ALL SELECT dolocationid, 0, 1 FROM trip_records)
  WHERE zone_id IS NOT NULL GROUP BY 1),
names AS (
  SELECT {_ZONE_NUM_SQL} AS zone_id, MAX(zone) AS zone FROM zone_lookup
  WHERE zone IS NOT NULL AND {_ZONE_NUM_SQL} IS NOT NULL GROUP BY 1)
SELECT g.zone_id, names.zone, CAST(pickups AS BIGINT) AS pickups, CAST(dropoffs AS BIGINT) AS dropoffs,
       pickups / SUM(pickups) OVER () AS pickup_share
FROM g LEFT JOIN names ON g.zone_id = names.zone_id
"""


def licence_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw licence code with its trip count and decoded carrier."""
    return au.licence_code_audit(read_trips(spark, data_dir))


LICENCE_CODE_AUDIT_SQL = """
SELECT hvfhs_license_num AS licence_code,
       CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
            WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' ELSE hvfhs_license_num END AS carrier,
       COALESCE(hvfhs_license_num IN ('HV0002','HV0003','HV0004','HV0005'), false) AS known,
       COUNT(*) AS trips
FROM trip_records GROUP BY 1
"""


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows occurring more than once, with their number of copies."""
    return au.duplicate_trip_rows(read_trips(spark, data_dir))


DUPLICATE_TRIP_ROWS_SQL = f"""
SELECT {", ".join(TRIP_COLUMNS)}, COUNT(*) AS copies FROM trip_records
GROUP BY ALL HAVING COUNT(*) >= 2
"""


def zone_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids with several names and names shared by several ids."""
    return au.zone_lookup_audit(read_zones(spark, data_dir))


ZONE_LOOKUP_AUDIT_SQL = """
WITH z AS (SELECT DISTINCT locationid, zone FROM zone_lookup WHERE zone IS NOT NULL)
SELECT 'id_many_names' AS kind, locationid AS subject, COUNT(*) AS n FROM z GROUP BY locationid HAVING COUNT(*) >= 2
UNION ALL
SELECT 'name_many_ids', zone, COUNT(*) FROM z GROUP BY zone HAVING COUNT(*) >= 2
"""


def store_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions, malformed values and missing counters per store qualifier."""
    return au.store_cell_audit(read_cells(spark, data_dir))


_SIGNED_BE_SQL = ("(CASE WHEN octet_length({v}) = 8 THEN (CAST('0x' || hex({v}) AS UBIGINT)::HUGEINT"
                  " - CASE WHEN CAST('0x' || hex({v}) AS UBIGINT) >= 9223372036854775808"
                  " THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT END)")
_LATEST_SQL = """
SELECT row_key, qualifier, arg_max(cell_value, version_ts) AS latest,
       COUNT(DISTINCT version_ts) AS versions, COUNT(*) AS cells,
       COUNT(*) FILTER (WHERE octet_length(cell_value) <> 8) AS bad_length
FROM store_cells GROUP BY 1, 2
"""

STORE_CELL_AUDIT_SQL = f"""
SELECT qualifier, CAST(SUM(cells) AS BIGINT) AS cells, COUNT(*) AS row_keys,
       COUNT(*) FILTER (WHERE versions >= 2) AS multi_version,
       CAST(SUM(bad_length) AS BIGINT) AS bad_length,
       (SELECT COUNT(DISTINCT row_key) FROM store_cells) - COUNT(*) AS missing_keys,
       COUNT(*) FILTER (WHERE {_SIGNED_BE_SQL.format(v="latest")} < 0) AS negative_latest
FROM ({_LATEST_SQL}) p GROUP BY 1
"""


def cells_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported counter cells decoded into one summary row per row key."""
    return au.cells_to_summary(read_cells(spark, data_dir))


def _cells_summary_sql():
    from ..schemas import COUNTER_COLUMNS
    cols = ", ".join(
        f"MAX(CASE WHEN qualifier = 'stats:{c}' THEN {_SIGNED_BE_SQL.format(v='latest')} END) AS {c}"
        for c in COUNTER_COLUMNS)
    return f"SELECT row_key AS hourly_route, {cols} FROM ({_LATEST_SQL}) p GROUP BY 1"


CELLS_TO_SUMMARY_SQL = _cells_summary_sql()


def hot_route_requests(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty most requested report routes, exactly as typed."""
    keys = ["carrier", "pickup_location", "dropoff_location", "hour"]
    g = read_requests(spark, data_dir).groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"))
    order = [F.desc("requests")] + [F.asc_nulls_first(c) for c in keys]
    # The top k fit one task; ranks follow the same order.
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *keys, "requests")


HOT_ROUTE_REQUESTS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, carrier, pickup_location, dropoff_location, hour, requests FROM (
  SELECT *, row_number() OVER (ORDER BY requests DESC, carrier ASC NULLS FIRST, pickup_location ASC NULLS FIRST,
                               dropoff_location ASC NULLS FIRST, hour ASC NULLS FIRST) AS rank
  FROM (SELECT carrier, pickup_location, dropoff_location, hour, COUNT(*) AS requests
        FROM route_requests GROUP BY ALL))
WHERE rank <= 20
"""


def publish_lookup_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the licence map and the one-name-per-id zone map, keyed by code."""
    maps = dims.lookup_maps(spark, read_zones(spark, data_dir))
    published = publish_keyed(maps, "lookup_maps", new_run_dir(spark, "lookup_maps"), ["kind", "code"])
    # Keys published earlier, and absent from this lookup, stay in the table but aren't this run's.
    return published.join(maps.select("kind", "code"), ["kind", "code"], "left_semi")


PUBLISH_LOOKUP_MAPS_SQL = """
SELECT * FROM (VALUES ('licence', 'HV0002', 'Juno'), ('licence', 'HV0003', 'Uber'),
                      ('licence', 'HV0004', 'Via'), ('licence', 'HV0005', 'Lyft')) v(kind, code, name)
UNION ALL
SELECT 'zone', locationid, MAX(zone) FROM zone_lookup WHERE zone IS NOT NULL GROUP BY locationid
"""


def query_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable carriers, zone names and hours of the report form."""
    return dims.query_options(spark, read_zones(spark, data_dir))


QUERY_OPTIONS_SQL = """
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM (SELECT 'carrier' AS dimension, name AS value FROM (VALUES ('Juno'), ('Lyft'), ('Uber'), ('Via')) c(name)
      UNION ALL SELECT DISTINCT 'zone', zone FROM zone_lookup WHERE zone IS NOT NULL
      UNION ALL SELECT 'hour', CAST(range AS VARCHAR) FROM range(24))
"""


# ---- paging ---------------------------------------------------------------------

PAGE_SIZE = 500_000


def page_trips(spark: SparkSession, data_dir: str, page_number: int = 0,
               page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of trips ordered by request time, as the paged endpoint
    serves them; ties broken by the other columns in table order."""
    from ..operators.paging import page
    ensure_utc(spark)
    trips = read_trips(spark, data_dir)
    ties = [F.asc_nulls_last(c) for c in TRIP_COLUMNS if c != "request_datetime"]
    return page(trips, "request_datetime", ties, page_size, page_number)


PAGE_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY request_datetime ASC NULLS LAST,
         {", ".join(c + " ASC NULLS LAST" for c in TRIP_COLUMNS if c != "request_datetime")}) AS position, *
  FROM trip_records)
WHERE position BETWEEN 1 AND 500000
"""
