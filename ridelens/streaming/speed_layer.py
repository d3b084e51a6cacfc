"""The speed layer: keep route summaries current from the live trip feed.

Source: a Kafka topic, or the same messages landed as Parquet files (one
Kafka-shaped row per message).  Sink: a keyed summary table updated once per
micro-batch through ``foreachBatch``; with a checkpoint, a restart resumes
from the last committed offsets and a replayed micro-batch rewrites its own
output, so every message counts exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.measures import route_key
from ..operators import aggregate as agg
from ..operators import messages as msg
from ..operators.enrich import kept_trips
from ..rules import UNIFIED
from ..schemas import COUNTER_COLUMNS, FEED_SCHEMA, ROUTE_KEYS, struct_of
from ..session import ensure_utc, unique_name
from ..sinks.tables import folders, read_newest, write_version
from .batch_log import BatchLog, observed
from .keyed_table import KeyedSummaryTable

TRIGGER_SECONDS = 5
_GENERATIONS = "speed_generations"

VIEW_FIELDS = ([("carrier", "string"), ("pickup_zone", "string"), ("dropoff_zone", "string"),
                ("hour_in_day", "bigint")]
               + [(c, "bigint" if c.endswith("_count") or c == "total_trip_time" else "double")
                  for c in COUNTER_COLUMNS])
VIEW_SCHEMA = struct_of(VIEW_FIELDS)
COMPAT_SCHEMA = struct_of([("hourly_route", "string")] + [(c, "bigint") for c in COUNTER_COLUMNS])


def read_feed_files(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream feed messages landed as Parquet files in ``folder``."""
    r = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def read_feed_kafka(spark: SparkSession, servers: str, topic: str,
                    starting_offsets: str = "latest", **options) -> DataFrame:
    """Subscribe to the trip topic and keep each message value as text,
    with its offset, partition and broker time."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for k, v in options.items():
        r = r.option(k, v)
    return r.load().select(F.col("offset").alias("msg_offset"),
                           F.col("partition").alias("topic_partition"),
                           F.col("timestamp").alias("broker_time"),
                           F.col("value").cast("string").alias("value"))


def speed_summary(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Route-hour summary of feed trips under the batch view's rules (works
    on a stream or a table)."""
    trips = msg.typed_messages(feed, keep=[])
    return agg.route_hourly(kept_trips(trips, zones), UNIFIED)


def compat_speed_summary(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Route summary under the legacy live layer's per-message arithmetic."""
    admitted = msg.admit(msg.decode_messages(feed))
    return msg.compat_summary(msg.compat_increments(admitted, zones))


@dataclass
class SpeedLocations:
    """Sink and checkpoint folders of the speed layer since its last reset, and the last offset it leaves out."""
    sink: str
    checkpoint: str
    cut_offset: int | None = None


def current_generation(spark: SparkSession, root: str) -> SpeedLocations:
    """Where the speed layer under ``root`` writes now; a reset by any process has moved it."""
    if not folders(spark, f"{root}/{_GENERATIONS}"):
        return SpeedLocations(f"{root}/summary", f"{root}/checkpoint")
    return SpeedLocations(**read_newest(spark, root, _GENERATIONS).first().asDict())


def next_generation(spark: SparkSession, root: str, cut_offset: int | None = None) -> SpeedLocations:
    """Move the speed layer to fresh folders after a batch rebuild: it counts only messages after ``cut_offset``."""
    g = f"{root}/{unique_name('generation')}"
    row = (f"{g}/summary", f"{g}/checkpoint", cut_offset)
    write_version(spark.createDataFrame([row], "sink string, checkpoint string, cut_offset bigint"), root, _GENERATIONS)
    return SpeedLocations(*row)


@dataclass
class SpeedRun:
    """A started speed-layer query and the table it keeps."""
    query: StreamingQuery
    table: KeyedSummaryTable
    quarantine: StreamingQuery | None = None
    log: BatchLog | None = None

    def wait(self) -> None:
        """Wait until the run stops; raises if one of its queries has failed."""
        for query in filter(None, (self.query, self.quarantine)):
            query.awaitTermination()
        if self.log:
            self.log.note_ended()


def start_summary_stream(summary: DataFrame, table: KeyedSummaryTable, checkpoint: str,
                         trigger_seconds: float | None = TRIGGER_SECONDS,
                         available_now: bool = False, name: str | None = None,
                         echo_rows: int = 0, log: BatchLog | None = None) -> SpeedRun:
    """Run an update-mode streaming aggregation into a keyed summary table.

    With ``available_now`` the query processes everything available and
    stops; otherwise it triggers every ``trigger_seconds``.  Starting again
    with the same checkpoint resumes where the last run stopped.  With
    ``echo_rows`` each micro-batch also prints that many updated routes.
    """
    def write(df, batch_id):
        if log:
            log.started(batch_id)
        table.write_batch(df, batch_id)
        if echo_rows:
            df.show(echo_rows, truncate=False)

    w = (summary.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(write))
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger_seconds:
        w = w.trigger(processingTime=f"{trigger_seconds} seconds")
    run = SpeedRun(w.start(), table, log=log)
    if log:
        log.query = run.query
    return run


def start_speed_layer(spark: SparkSession, feed: DataFrame, zones: DataFrame, sink_root: str,
                      checkpoint: str, available_now: bool = False,
                      trigger_seconds: float = TRIGGER_SECONDS, compact_every: int = 100,
                      echo_rows: int = 0) -> SpeedRun:
    """Start (or resume from ``checkpoint``) the route-hour speed layer.

    A second query sets undecodable messages aside under ``sink_root``/quarantine,
    each once across restarts.  Every attempt of a micro-batch is logged under
    ``sink_root``/log, see ``read_batch_log``.
    """
    ensure_utc(spark)
    aside = (msg.quarantine(feed).writeStream.format("parquet").option("path", f"{sink_root}/quarantine")
             .option("checkpointLocation", f"{checkpoint}-quarantine"))
    aside = aside.trigger(availableNow=True) if available_now else \
        aside.trigger(processingTime=f"{trigger_seconds} seconds")
    table = KeyedSummaryTable(sink_root, ROUTE_KEYS, VIEW_SCHEMA, compact_every)
    run = start_summary_stream(speed_summary(observed(feed), zones), table, checkpoint, trigger_seconds, available_now,
                               echo_rows=echo_rows, log=BatchLog(spark, f"{sink_root}/log"))
    run.quarantine = aside.start()
    return run


def start_next_run(spark: SparkSession, feed: DataFrame, zones: DataFrame, root: str, **options) -> SpeedRun:
    """Start or resume the speed layer under ``root``, where its last reset has left it."""
    now = current_generation(spark, root)
    if now.cut_offset is not None:
        feed = feed.where(F.col("msg_offset") > now.cut_offset)
    return start_speed_layer(spark, feed, zones, now.sink, now.checkpoint, **options)


def start_compat_speed_layer(spark: SparkSession, feed: DataFrame, zones: DataFrame,
                             sink_root: str, checkpoint: str, available_now: bool = False,
                             trigger_seconds: float = TRIGGER_SECONDS) -> SpeedRun:
    """Start (or resume) the speed layer under the legacy arithmetic."""
    ensure_utc(spark)
    table = KeyedSummaryTable(sink_root, ["hourly_route"], COMPAT_SCHEMA)
    return start_summary_stream(compat_speed_summary(feed, zones), table, checkpoint,
                                trigger_seconds, available_now)


def with_route_key(view: DataFrame) -> DataFrame:
    """Put the string route key in front of a summary's columns."""
    return view.select(route_key(*ROUTE_KEYS).alias("hourly_route"), *view.columns)
