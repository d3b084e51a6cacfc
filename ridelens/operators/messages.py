"""Live-feed messages: decode, set aside, admit, type and increment.

These are plain DataFrame transforms, so the streaming jobs and any batch
replay of the feed run the very same code.  JSON is parsed once per message
on the JVM with ``from_json``; ``try_parse_json`` runs only on the few
messages that fail, to tell cut-off text from valid JSON that is not an object.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..functions.measures import known_carrier, route_key
from ..functions.parsing import iso_timestamp, strict_bigint, strict_double, typed_field
from ..rules import NULL_TEXT
from ..schemas import COUNTER_COLUMNS, REVENUE_PARTS, TRIP_COLUMNS, TRIP_FIELDS, struct_of
from ..session import sized_broadcast
from .dimensions import zone_map

_END = "_end"
_DECODE_SCHEMA = ArrayType(struct_of([(n, "string") for n in TRIP_COLUMNS] + [(_END, "string")]))
# A number that is a member's value.  Each match starts where the last one ended and skips
# whole strings, so digits within a text don't count; it ends at a nested object or list.
_NUMBER = (r'\G((?:\A\s*+\{)?(?:[^"0-9\[{\-]++|"(?:[^"\\]++|\\.)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}])')
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
FEED_META = ["msg_offset", "broker_time"]


def with_parsed(feed: DataFrame) -> DataFrame:
    """Add the parsed message ``_j`` and its ``decode_status``: 'ok',
    'null_value', 'malformed' (not JSON, cut off or empty) or 'not_object'.

    The parser stops at the end of the first JSON value, whatever follows.  So
    the message is parsed as the first of two array elements: only if it is one
    whole object does the marker come second and last."""
    # The parser would write numbers anew, 1.50 as 1.5; as strings they keep their own text.
    value = F.when(F.col("value").rlike(r'"\s*:\s*-?[0-9]'), F.regexp_replace("value", _NUMBER, '$1"$2"')).otherwise(F.col("value"))
    j = F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{_END}":"1"}}]')), _DECODE_SCHEMA, _STRICT)
    # Exploding a one-element array makes the parsed struct a generated
    # column: filters on it stay above the parse instead of being pushed down
    # with the parse inlined into each condition, so every message is parsed
    # exactly once.
    p = feed.select("*", F.explode(F.array(j)).alias("_both"))
    whole = (F.size("_both") == 2) & F.get("_both", F.lit(0)).isNotNull() & (F.get("_both", F.lit(1))[_END] == "1")
    failed = ~F.coalesce(whole, F.lit(False))
    valid = F.try_parse_json("value").isNotNull() & F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))).isNotNull()
    status = (F.when(F.col("value").isNull(), "null_value")
              .when(failed & ~valid, "malformed")
              .when(failed, "not_object")
              .otherwise("ok"))
    return p.withColumn("decode_status", status).withColumn("_j", F.get("_both", F.lit(0))).drop("_both")


def decode_messages(feed: DataFrame, keep=FEED_META) -> DataFrame:
    """One row per message holding a JSON object: the feed columns in ``keep``
    and the 24 declared trip fields as optional strings."""
    p = with_parsed(feed).where(F.col("decode_status") == "ok")
    return p.select(*keep, *[F.col(f"_j.{c}").alias(c) for c in TRIP_COLUMNS])


def quarantine(feed: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the reason; the value unchanged."""
    p = with_parsed(feed).where(F.col("decode_status") != "ok")
    return p.select("msg_offset", "topic_partition", "broker_time",
                    F.col("decode_status").alias("reason"), "value")


ADMIT_FIELDS = ["hvfhs_license_num", "pickup_datetime", "request_datetime",
                "pulocationid", "dolocationid", "base_passenger_fare"]


def admit(decoded: DataFrame) -> DataFrame:
    """Keep messages carrying every field the live layer needs.  Presence is
    tested on the raw strings, before any parsing."""
    cond = F.lit(True)
    for c in ADMIT_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return decoded.where(cond)


def type_trip_text(decoded: DataFrame, keep=FEED_META, timestamp_parser=iso_timestamp) -> DataFrame:
    """Type the 24 text fields to the trip schema; unparsable values are NULL."""
    return decoded.select(*keep, *[typed_field(n, t, timestamp_parser).alias(n) for n, t in TRIP_FIELDS])


def typed_messages(feed: DataFrame, keep=FEED_META) -> DataFrame:
    """Decode and type every decodable feed message."""
    return type_trip_text(decode_messages(feed, keep), keep)


def compat_increments(admitted: DataFrame, zones: DataFrame, keep=("msg_offset",)) -> DataFrame:
    """The ten per-message counter increments of the legacy live layer.

    Carrier is the brand of an exact licence code, else the text 'null'; zone
    names come from the one-name-per-id map matched on the raw id text
    (dropoff by the dropoff id), else 'null'; the hour is the pickup hour or
    0.  Each count adds 1; surcharge and tolls add their truncated value,
    trip time its integer value (0 when missing); revenue adds the seven parts
    with missing ones as 0, summed exactly, then truncated; wait adds pickup
    minus request in milliseconds, a missing time counting as epoch 0.
    """
    names = sized_broadcast(zone_map(zones))
    pu = names.select(F.col("locationid").alias("_pu_id"), F.col("zone").alias("_pu_name"))
    do = names.select(F.col("locationid").alias("_do_id"), F.col("zone").alias("_do_name"))
    m = admitted.join(pu, admitted["pulocationid"] == pu["_pu_id"], "left")
    m = m.join(do, m["dolocationid"] == do["_do_id"], "left")
    pickup = iso_timestamp("pickup_datetime")
    request = iso_timestamp("request_datetime")
    null_text = F.lit(NULL_TEXT)
    hour = F.coalesce(F.hour(pickup), F.lit(0))
    key = route_key(F.coalesce(known_carrier("hvfhs_license_num"), null_text),
                    F.coalesce(F.col("_pu_name"), null_text),
                    F.coalesce(F.col("_do_name"), null_text), hour)

    # Whole numbers of millionths keep the sum of the parts exact.
    price = sum(F.expr(f"CASE WHEN abs({p}) < 1e12D THEN bigint(round({p} * 1e6D)) ELSE 0 END") for p in REVENUE_PARTS)

    def whole(c):
        return F.coalesce(strict_double(c).try_cast("bigint"), F.lit(0))

    parts = m.select(*keep, *[strict_double(p).alias(p) for p in REVENUE_PARTS],
                     key.alias("hourly_route"),
                     whole("congestion_surcharge").alias("_cs"),
                     whole("tolls").alias("_tolls"),
                     F.coalesce(strict_bigint("trip_time"), F.lit(0)).alias("_tt"),
                     (F.coalesce(F.unix_millis(pickup), F.lit(0))
                      - F.coalesce(F.unix_millis(request), F.lit(0))).alias("_wait"))
    one = F.lit(1).cast("bigint")
    values = {
        "congestion_surcharge_count": one, "total_congestion_surcharge": F.col("_cs"),
        "tolls_count": one, "total_tolls": F.col("_tolls"),
        "revenue_count": one, "total_revenue": F.expr("_price DIV 1000000"),
        "trip_time_count": one, "total_trip_time": F.col("_tt"),
        "wait_time_count": one, "total_wait_time": F.col("_wait"),
    }
    return parts.withColumn("_price", price).select(*keep, "hourly_route", *[values[c].alias(c) for c in COUNTER_COLUMNS])


def compat_summary(increments: DataFrame) -> DataFrame:
    """Sum the increments by route key."""
    return increments.groupBy("hourly_route").agg(*[F.try_sum(c).alias(c) for c in COUNTER_COLUMNS])


def trips_to_messages(trips: DataFrame) -> DataFrame:
    """One JSON message per trip: the non-NULL columns in table order, every
    value a string; times as ``yyyy-MM-ddTHH:mm:ss.SSS`` UTC.

    ``to_json`` of a struct leaves NULL members out, which is exactly the
    feed's convention for missing values.
    """
    fields = []
    for n, t in TRIP_FIELDS:
        c = F.col(n)
        if t == "timestamp":
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS")
        elif t != "string":
            c = c.cast("string")
        fields.append(c.alias(n))
    return trips.select(F.to_json(F.struct(*fields)).alias("value"))


def late_messages(typed: DataFrame, min_lag_seconds: int = 3600) -> DataFrame:
    """Typed feed trips whose pickup is more than an hour before receipt."""
    lag_us = F.unix_micros("broker_time") - F.unix_micros("pickup_datetime")
    lag = F.floor(lag_us / F.lit(1_000_000)).cast("bigint")
    return (typed.where(F.col("pickup_datetime").isNotNull() & (lag_us > min_lag_seconds * 1_000_000))
            .select("msg_offset", "broker_time", "pickup_datetime",
                    F.to_date("pickup_datetime").alias("pickup_date"), lag.alias("lag_seconds")))


def resent_messages(feed: DataFrame) -> DataFrame:
    """Values sent more than once under different offsets."""
    # Group by a SHA-256 digest and length of the text instead of the text
    # itself: the shuffle carries 40 bytes per message instead of the payload.
    digest = [F.sha2("value", 256).alias("_digest"), F.length("value").alias("_len")]
    g = (feed.where(F.col("value").isNotNull()).groupBy(*digest)
         .agg(F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
              F.count(F.lit(1)).alias("copies"),
              F.min_by("broker_time", "msg_offset").alias("_first_t"),
              F.max_by("broker_time", "msg_offset").alias("_last_t")))
    span = F.floor((F.unix_micros("_last_t") - F.unix_micros("_first_t")) / F.lit(1_000_000)).cast("bigint")
    return g.where(F.col("copies") >= 2).select("first_offset", "last_offset", "copies",
                                                span.alias("span_seconds"))


def feed_volume(feed: DataFrame) -> DataFrame:
    """Per broker-time hour and partition: messages, undecodable messages and
    decodable messages whose trip began more than an hour before receipt."""
    p = with_parsed(feed)
    pickup = iso_timestamp("_j.pickup_datetime")
    late = (F.col("decode_status") == "ok") & pickup.isNotNull() & (
        F.unix_micros("broker_time") - F.unix_micros(pickup) > 3600 * 1_000_000)
    return p.groupBy(F.date_trunc("hour", "broker_time").alias("hour_start"), "topic_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("decode_status") != "ok", 1)).alias("undecodable"),
        F.count(F.when(late, 1)).alias("late"))


def publish_messages_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send messages (a ``value`` column) to a Kafka topic in one batch job."""
    (messages.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def write_messages_text(messages: DataFrame, path: str) -> None:
    """Write messages as text lines, one JSON object per line."""
    messages.select("value").write.mode("errorifexists").text(path)


#: Offsets in one slice of the feed; messages meet micro-batches slice by slice.
LAG_SLICE = 1024


def batch_lag(log: DataFrame, feed: DataFrame, trigger_seconds: int = 5) -> DataFrame:
    """Per micro-batch in the speed layer's log: its messages, the oldest one's
    broker time, and how long that one waited until the batch was finished.

    A batch that ran again counts each message once, from its first trigger to its
    first finish. Batches without messages or without a finish stay, with NULLs.
    """
    def slice_of(offset: str):
        return F.floor(F.col(offset) / LAG_SLICE)

    ranges = (log.where("last_offset >= first_offset").select("batch_id", "first_offset", "last_offset").distinct()
              .withColumn("slice", F.explode(F.sequence(slice_of("first_offset"), slice_of("last_offset")))))
    read = (feed.select("msg_offset", "broker_time", slice_of("msg_offset").alias("slice")).join(ranges, "slice")
            .where(F.col("msg_offset").between(F.col("first_offset"), F.col("last_offset")))
            .groupBy("batch_id", "msg_offset").agg(F.min("broker_time").alias("broker_time"))
            .groupBy("batch_id").agg(F.count("*").alias("messages"), F.min("broker_time").alias("oldest_unprocessed")))
    runs = log.groupBy("batch_id").agg(F.min("triggered_at").alias("triggered_at"), F.min("finished_at").alias("finished_at"))
    waited = F.unix_micros("finished_at") - F.unix_micros("oldest_unprocessed")
    in_time = F.col("finished_at") <= F.col("triggered_at") + F.make_dt_interval(secs=F.lit(trigger_seconds))
    return runs.join(read, "batch_id", "left").select(
        "batch_id", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"), "oldest_unprocessed",
        "triggered_at", "finished_at", F.floor(waited / 1_000_000).cast("bigint").alias("delay_seconds"),
        F.coalesce(in_time, F.lit(False)).alias("kept_up"))
