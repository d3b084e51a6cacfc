"""Speed-layer and live-feed jobs over the trip message feed.

Jobs whose result is a stream's final state run the streaming query to
completion (``availableNow``) against a fresh checkpoint and sink under the
session's storage root, then read the sink.  Row-level transforms of the
feed are shown on the feed table directly; the streaming jobs run the very
same transforms.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregate as agg
from ..operators import messages as msg
from ..operators import repair, zone_watch
from ..operators.enrich import kept_trips
from ..schemas import COUNTER_COLUMNS, TRIP_COLUMNS, TRIP_FIELDS
from ..session import ensure_utc, new_run_dir, unique_name
from ..sinks.tables import overwrite_table, recreate_table
from ..sources.tables import read_feed, read_trips, read_zones
from ..streaming import speed_layer as sl
from ..streaming.keyed_table import KeyedSummaryTable
from ..schemas import struct_of
from .sql_common import kept_sql, route_view_sql, typed_field_sql

FEED_FILE = "trip_messages.parquet"


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's feed table read as a stream, be it one file or a folder of them."""
    # A stream takes a single file only by a pattern; braces make one that matches just this name.
    return sl.read_feed_files(spark, f"{data_dir}/{{{FEED_FILE}}}")


def _await(run) -> None:
    run.wait()


def run_speed_layer(spark: SparkSession, data_dir: str, root: str | None = None) -> KeyedSummaryTable:
    """Run the speed layer over the whole feed into a fresh sink, with the
    undecodable messages set aside by a second query on the same feed."""
    ensure_utc(spark)
    root = root or new_run_dir(spark, "speed_layer")
    run = sl.start_speed_layer(spark, feed_stream(spark, data_dir), read_zones(spark, data_dir),
                               f"{root}/summary", f"{root}/checkpoint", available_now=True)
    _await(run)
    return run.table


# ---- row-level feed transforms ----------------------------------------------

def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decodable feed message's 24 declared trip fields as strings."""
    ensure_utc(spark)
    return msg.decode_messages(read_feed(spark, data_dir))


def admit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages carrying every field the live layer needs."""
    ensure_utc(spark)
    return msg.admit(msg.decode_messages(read_feed(spark, data_dir)))


def type_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages typed into the trip schema; bad values become NULL."""
    ensure_utc(spark)
    return msg.typed_messages(read_feed(spark, data_dir))


def trip_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admitted message, the legacy live layer's ten increments."""
    ensure_utc(spark)
    admitted = msg.admit(msg.decode_messages(read_feed(spark, data_dir)))
    return msg.compat_increments(admitted, read_zones(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed trips received more than an hour after pickup, with their lag."""
    ensure_utc(spark)
    return msg.late_messages(msg.typed_messages(read_feed(spark, data_dir)))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values sent more than once under different offsets."""
    ensure_utc(spark)
    return msg.resent_messages(read_feed(spark, data_dir))


def speed_layer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch, how long its oldest message waited, and whether it kept up with the trigger."""
    ensure_utc(spark)
    return msg.batch_lag(spark.read.parquet(f"{data_dir}/speed_batches.parquet"), read_feed(spark, data_dir))


def repair_speed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the trips that the logged micro-batches counted never or more than once, and what corrects its totals."""
    ensure_utc(spark)
    log = spark.read.parquet(f"{data_dir}/speed_batches.parquet")
    found = repair.corrections(log, read_feed(spark, data_dir), read_zones(spark, data_dir))
    return overwrite_table(found, "speed_corrections", new_run_dir(spark, "speed_corrections"))


def trips_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip as a feed JSON message, also written as text lines."""
    ensure_utc(spark)
    out = msg.trips_to_messages(read_trips(spark, data_dir))
    path = new_run_dir(spark, "trip_messages_out")
    out.write.text(path)
    return spark.read.schema("value string").text(path)


# ---- streaming jobs -----------------------------------------------------------

def speed_layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route-hour summary kept by the speed layer over the whole feed."""
    table = run_speed_layer(spark, data_dir)
    return table.read(spark)


def speed_summary_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The speed layer's update output: per micro-batch, the new absolute
    totals of each route it touched."""
    table = run_speed_layer(spark, data_dir)
    u = table.updates(spark)
    return u.select("batch_id", *[c for c in u.columns if c != "batch_id"])


def publish_speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed layer, compact its micro-batch outputs into one version
    sorted by key, and return the published table with its route key."""
    table = run_speed_layer(spark, data_dir)
    return sl.with_route_key(table.compact(spark))


def speed_summary_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The speed summary under the legacy per-message arithmetic."""
    ensure_utc(spark)
    root = new_run_dir(spark, "speed_compat")
    _archive_quarantine(spark, data_dir, root)
    run = sl.start_compat_speed_layer(spark, feed_stream(spark, data_dir), read_zones(spark, data_dir),
                                      f"{root}/summary", f"{root}/checkpoint", available_now=True)
    _await(run)
    return run.table.read(spark)


def _start_files_stream(df: DataFrame, path: str, checkpoint: str):
    """Append a stream's rows to Parquet files; the sink's commit log keeps
    each row once across restarts."""
    return (df.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _await_query(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _stream_to_files(df: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append a stream's rows to Parquet files; returns all that they hold, which may be nothing yet."""
    _await_query(_start_files_stream(df, path, checkpoint))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _archive_quarantine(spark, data_dir, root) -> DataFrame:
    return _stream_to_files(msg.quarantine(feed_stream(spark, data_dir)), f"{root}/quarantine", f"{root}/quarantine_checkpoint")


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages that cannot be decoded, set aside with the reason.

    The file sink's commit log makes each set-aside message appear once
    across restarts."""
    ensure_utc(spark)
    return _archive_quarantine(spark, data_dir, new_run_dir(spark, "quarantine"))


def archive_feed_trips(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append every typed feed trip to an archive table, exactly once, so the
    next batch rebuild can take over what the stream has seen."""
    ensure_utc(spark)
    root = root or new_run_dir(spark, "feed_archive")
    return _stream_to_files(msg.typed_messages(feed_stream(spark, data_dir)), f"{root}/trips", f"{root}/checkpoint")


FEED_VOLUME_SCHEMA = struct_of([("hour_start", "timestamp"), ("topic_partition", "int"),
                                ("messages", "bigint"), ("undecodable", "bigint"), ("late", "bigint")])


def feed_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, undecodable messages and late trips per broker hour and
    partition, kept by a streaming aggregation."""
    ensure_utc(spark)
    root = new_run_dir(spark, "feed_volume")
    table = KeyedSummaryTable(f"{root}/summary", ["hour_start", "topic_partition"], FEED_VOLUME_SCHEMA)
    run = sl.start_summary_stream(msg.feed_volume(feed_stream(spark, data_dir)), table,
                                  f"{root}/checkpoint", available_now=True)
    _await(run)
    return table.read(spark)


def live_zone_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup zone's live trips and waits by clock hour, kept by a stream, beside what is usual at that hour."""
    ensure_utc(spark)
    root, zones = new_run_dir(spark, "zone_watch"), read_zones(spark, data_dir)
    zone_watch.usual_hours(kept_trips(read_trips(spark, data_dir), zones), 2022).write.parquet(f"{root}/usual")
    live = kept_trips(msg.typed_messages(feed_stream(spark, data_dir), keep=[]), zones)
    table = KeyedSummaryTable(f"{root}/live", zone_watch.KEYS, zone_watch.HOURS_SCHEMA)
    _await(sl.start_summary_stream(zone_watch.live_hours(live), table, f"{root}/checkpoint", available_now=True))
    return zone_watch.compared(table.read(spark), spark.read.parquet(f"{root}/usual"))


def reset_speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a batch rebuild: drop the speed summary with the data this run
    wrote, declare it again empty, and leave the next speed run a new
    checkpoint so it counts only messages it reads from then on."""
    ensure_utc(spark)
    name = unique_name("speed_summary")
    root = new_run_dir(spark, "speed_reset")
    zones, feed = read_zones(spark, data_dir), feed_stream(spark, data_dir)
    run = sl.start_next_run(spark, feed, zones, root, available_now=True)
    _await(run)
    overwrite_table(sl.with_route_key(run.table.compact(spark)), name, root)
    cut_offset = read_feed(spark, data_dir).agg(F.max("msg_offset")).first()[0]
    return reset_speed_layer(spark, name, root, cut_offset)


def reset_speed_layer(spark: SparkSession, table: str, root: str, cut_offset: int | None = None) -> DataFrame:
    """Drop the published speed summary and the micro-batches behind it, and declare it again, empty.

    The next run under ``root`` finds fresh sink and checkpoint folders, and counts only
    messages after ``cut_offset``, up to which the batch layer has taken over.  Files
    that another process has written stay, but are no longer read."""
    KeyedSummaryTable(sl.current_generation(spark, root).sink, [], sl.VIEW_SCHEMA).purge(spark)
    schema = struct_of([("hourly_route", "string")] + sl.VIEW_FIELDS)
    empty = recreate_table(spark, table, schema, root, purge=True)
    sl.next_generation(spark, root, cut_offset)
    return empty


def layer_handover(spark: SparkSession, data_dir: str, cut_offset: int | None = None) -> DataFrame:
    """Move feed trips up to ``cut_offset`` into the batch layer and let the
    speed layer count only later messages; merged totals do not change.

    Steps: archive the typed feed, rebuild the batch layer from trips plus
    archived feed trips up to the cut, start a fresh speed layer (new
    checkpoint and sink) over messages after the cut, and merge both.
    The default cut is the feed's approximate median offset.
    """
    ensure_utc(spark)
    from .batch import build_batch_layer
    root = new_run_dir(spark, "handover")
    feed = read_feed(spark, data_dir)
    if cut_offset is None:
        cut_offset = int(feed.select(F.percentile_approx("msg_offset", 0.5)).first()[0] or 0)
    archive = archive_feed_trips(spark, data_dir, root=f"{root}/archive")
    batch_trips = read_trips(spark, data_dir).unionByName(
        archive.where(F.col("msg_offset") <= cut_offset).select(*TRIP_COLUMNS))
    zones = read_zones(spark, data_dir)
    summary = build_batch_layer(spark, batch_trips, zones, f"{root}/batch", prefix=unique_name("handover"))
    later = feed_stream(spark, data_dir).where(F.col("msg_offset") > cut_offset)
    run = sl.start_speed_layer(spark, later, zones, f"{root}/speed", f"{root}/speed_checkpoint",
                               available_now=True)
    _await(run)
    merged = agg.merge_layers(summary.drop("hourly_route"), run.table.read(spark))
    return merged.drop("in_batch", "in_speed")


# ---- SQL stating each result (checked on DuckDB by the tests) ----


_DECODABLE_SQL = ("(value IS NOT NULL AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' "
                  "ELSE false END)")

DECODE_MESSAGES_SQL = (
    "SELECT msg_offset, broker_time, "
    + ", ".join(f"CASE WHEN json_valid(value) THEN json_extract_string(value, '$.{c}') END AS {c}"
                for c in TRIP_COLUMNS)
    + f" FROM trip_messages WHERE {_DECODABLE_SQL}")

ADMIT_MESSAGES_SQL = f"""
SELECT * FROM ({DECODE_MESSAGES_SQL}) d
WHERE hvfhs_license_num IS NOT NULL AND pickup_datetime IS NOT NULL AND request_datetime IS NOT NULL
  AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND base_passenger_fare IS NOT NULL
"""

TYPE_MESSAGES_SQL = (
    "SELECT msg_offset, broker_time, "
    + ", ".join(f"{typed_field_sql(n, t)} AS {n}" for n, t in TRIP_FIELDS)
    + f" FROM ({DECODE_MESSAGES_SQL}) d")

ARCHIVE_FEED_TRIPS_SQL = TYPE_MESSAGES_SQL

MESSAGE_QUARANTINE_SQL = f"""
SELECT msg_offset, topic_partition, broker_time,
       CASE WHEN value IS NULL THEN 'null_value' WHEN NOT json_valid(value) THEN 'malformed'
            ELSE 'not_object' END AS reason, value
FROM trip_messages WHERE NOT {_DECODABLE_SQL}
"""

_ZONE_MAP_SQL = "SELECT locationid, MAX(zone) AS zone FROM zone_lookup WHERE zone IS NOT NULL GROUP BY 1"
_DEC = "CAST({} AS DECIMAL(24,6))"

TRIP_INCREMENTS_SQL = f"""
WITH p AS (
  SELECT a.msg_offset,
         COALESCE(CASE a.hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
                  WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END, 'null') AS carrier,
         COALESCE(pz.zone, 'null') AS pu, COALESCE(dz.zone, 'null') AS dz_name,
         {typed_field_sql("a.pickup_datetime", "timestamp")} AS pt,
         {typed_field_sql("a.request_datetime", "timestamp")} AS rt,
         {typed_field_sql("a.congestion_surcharge", "double")} AS cs,
         {typed_field_sql("a.tolls", "double")} AS tl,
         {typed_field_sql("a.trip_time", "bigint")} AS tt,
         """ + ",\n         ".join(
    f"COALESCE({_DEC.format(typed_field_sql('a.' + c, 'double'))}, 0)" + f" AS r_{c}"
    for c in ["base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge",
              "airport_fee", "tips"]) + f"""
  FROM ({ADMIT_MESSAGES_SQL}) a
  LEFT JOIN ({_ZONE_MAP_SQL}) pz ON a.pulocationid = pz.locationid
  LEFT JOIN ({_ZONE_MAP_SQL}) dz ON a.dolocationid = dz.locationid)
SELECT msg_offset,
       concat_ws('|', carrier, pu, dz_name, CAST(COALESCE(hour(pt), 0) AS VARCHAR)) AS hourly_route,
       1 AS congestion_surcharge_count, COALESCE(TRY_CAST(trunc(cs) AS BIGINT), 0) AS total_congestion_surcharge,
       1 AS tolls_count, COALESCE(TRY_CAST(trunc(tl) AS BIGINT), 0) AS total_tolls,
       1 AS revenue_count,
       CAST(trunc(r_base_passenger_fare + r_tolls + r_bcf + r_sales_tax + r_congestion_surcharge
                  + r_airport_fee + r_tips) AS BIGINT) AS total_revenue,
       1 AS trip_time_count, COALESCE(tt, 0) AS total_trip_time,
       1 AS wait_time_count, COALESCE(epoch_ms(pt), 0) - COALESCE(epoch_ms(rt), 0) AS total_wait_time
FROM p
"""

SPEED_SUMMARY_COMPAT_SQL = (
    "SELECT hourly_route, "
    + ", ".join(f"CAST(SUM({c}) AS BIGINT) AS {c}" for c in COUNTER_COLUMNS)
    + f" FROM ({TRIP_INCREMENTS_SQL}) i GROUP BY 1")

#: Typed feed trips with the time each was received.
TYPED_FEED_SQL = "SELECT broker_time, " + ", ".join(n for n, _ in TRIP_FIELDS) + f" FROM ({TYPE_MESSAGES_SQL}) tm"

_TYPED_TRIPS_SQL = "(SELECT " + ", ".join(n for n, _ in TRIP_FIELDS) + f" FROM ({TYPE_MESSAGES_SQL}) tm)"

SPEED_LAYER_SUMMARY_SQL = route_view_sql(kept_sql(_TYPED_TRIPS_SQL))

_MEAN_WAIT_SQL = "SUM(wait_time)::DOUBLE / COUNT(wait_time) / 60"

LIVE_ZONE_WATCH_SQL = f"""
WITH live AS (SELECT pickup_zone, date_trunc('hour', pickup_datetime) AS hour_start, COUNT(*) AS trips, {_MEAN_WAIT_SQL} AS avg_wait_min
              FROM ({kept_sql(_TYPED_TRIPS_SQL)}) k GROUP BY 1, 2),
usual AS (SELECT pickup_zone, hour_in_day, COUNT(*) / 365.0 AS usual_trips, {_MEAN_WAIT_SQL} AS usual_wait_min
          FROM ({kept_sql()}) k WHERE year(pickup_datetime AT TIME ZONE 'UTC') = 2022 GROUP BY 1, 2)
SELECT l.pickup_zone, hour_start, trips, avg_wait_min, COALESCE(usual_trips, 0)::DOUBLE AS usual_trips, usual_wait_min
FROM live l LEFT JOIN usual u ON l.pickup_zone = u.pickup_zone AND hour(hour_start) = u.hour_in_day
"""

PUBLISH_SPEED_SUMMARY_SQL = f"""
SELECT concat_ws('|', carrier, pickup_zone, dropoff_zone, CAST(hour_in_day AS VARCHAR)) AS hourly_route, *
FROM ({SPEED_LAYER_SUMMARY_SQL}) v
"""

RESET_SPEED_SUMMARY_SQL = f"SELECT * FROM ({PUBLISH_SPEED_SUMMARY_SQL}) s WHERE false"

_REPAIRED = {"congestion_surcharge": "CAST(congestion_surcharge AS DECIMAL(18,2))", "tolls": "CAST(tolls AS DECIMAL(18,2))",
             "revenue": "revenue_dec", "trip_time": "trip_time", "wait_time": "wait_time"}

REPAIR_SPEED_TOTALS_SQL = f"""
WITH times AS (
  SELECT m.msg_offset, COUNT(b.batch_id) AS n FROM trip_messages m LEFT JOIN speed_batches b
    ON m.msg_offset BETWEEN b.first_offset AND b.last_offset AND b.finished_at IS NOT NULL
  WHERE m.msg_offset <= (SELECT MAX(last_offset) FROM speed_batches) GROUP BY 1),
k AS ({kept_sql(f"(SELECT t.*, 1 - n AS copies FROM ({TYPE_MESSAGES_SQL}) t JOIN times USING (msg_offset) WHERE n <> 1)")})
SELECT carrier, pickup_zone, dropoff_zone, hour_in_day, COUNT(*) FILTER (WHERE copies = 1) AS missed,
       COALESCE(SUM(-copies) FILTER (WHERE copies < 0), 0)::BIGINT AS surplus,
       {", ".join(f"COALESCE(SUM(copies) FILTER (WHERE {v} IS NOT NULL), 0)::BIGINT AS {m}_count, "
                  f"COALESCE(SUM(copies * {v}), 0)::{'BIGINT' if m == 'trip_time' else 'DOUBLE'} AS total_{m}"
                  for m, v in _REPAIRED.items())}
FROM k GROUP BY 1, 2, 3, 4
"""

_ALL_TRIPS_SQL = ("(SELECT " + ", ".join(n for n, _ in TRIP_FIELDS) + " FROM trip_records UNION ALL "
                  + _TYPED_TRIPS_SQL[1:-1] + ")")

LAYER_HANDOVER_SQL = route_view_sql(kept_sql(_ALL_TRIPS_SQL))

LATE_MESSAGES_SQL = f"""
SELECT msg_offset, broker_time, pickup_datetime, CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(floor((epoch_us(broker_time) - epoch_us(pickup_datetime)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM ({TYPE_MESSAGES_SQL}) t
WHERE pickup_datetime IS NOT NULL AND epoch_us(broker_time) - epoch_us(pickup_datetime) > 3600000000
"""

RESENT_MESSAGES_SQL = """
SELECT MIN(msg_offset) AS first_offset, MAX(msg_offset) AS last_offset, COUNT(*) AS copies,
       CAST(floor((epoch_us(arg_max(broker_time, msg_offset)) - epoch_us(arg_min(broker_time, msg_offset)))
                  / 1000000.0) AS BIGINT) AS span_seconds
FROM trip_messages WHERE value IS NOT NULL GROUP BY value HAVING COUNT(*) >= 2
"""

FEED_VOLUME_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', broker_time) AS hour_start, topic_partition, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE NOT {_DECODABLE_SQL}) AS undecodable,
       COUNT(*) FILTER (WHERE {_DECODABLE_SQL} AND pt IS NOT NULL
                        AND epoch_us(broker_time) - epoch_us(pt) > 3600000000) AS late
FROM (SELECT *, CASE WHEN {_DECODABLE_SQL} THEN
             {typed_field_sql("json_extract_string(value, '$.pickup_datetime')", "timestamp")} END AS pt
      FROM trip_messages)
GROUP BY 1, 2
"""

_BATCH_PICKUPS_SQL = "(SELECT pickup_datetime AT TIME ZONE 'UTC' AS pickup_datetime FROM trip_records)"
_SPEED_PICKUPS_SQL = f"(SELECT pickup_datetime FROM ({TYPE_MESSAGES_SQL}) tm)"

LAYER_TIME_COVERAGE_SQL = f"""
WITH b AS {_BATCH_PICKUPS_SQL}, s AS {_SPEED_PICKUPS_SQL},
rb AS (SELECT MIN(pickup_datetime) AS lo, MAX(pickup_datetime) AS hi FROM b),
rs AS (SELECT MIN(pickup_datetime) AS lo, MAX(pickup_datetime) AS hi FROM s)
SELECT 'batch' AS layer, COUNT(*) AS trips, MIN(pickup_datetime) AS first_pickup, MAX(pickup_datetime) AS last_pickup,
       COUNT(*) FILTER (WHERE pickup_datetime BETWEEN (SELECT lo FROM rs) AND (SELECT hi FROM rs)) AS inside_other_layer
FROM b
UNION ALL
SELECT 'speed', COUNT(*), MIN(pickup_datetime), MAX(pickup_datetime),
       COUNT(*) FILTER (WHERE pickup_datetime BETWEEN (SELECT lo FROM rb) AND (SELECT hi FROM rb))
FROM s
"""
