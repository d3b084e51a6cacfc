"""Each pickup zone's live trips and waits, hour by hour, beside what is usual there at that hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import struct_of
from ..session import sized_broadcast

KEYS = ["pickup_zone", "hour_start"]
HOURS_SCHEMA = struct_of([("pickup_zone", "string"), ("hour_start", "timestamp"), ("trips", "bigint"),
                          ("waits", "bigint"), ("wait_time", "bigint")])


def _waits() -> list:
    return [F.count("*").alias("trips"), F.count("wait_time").alias("waits"), F.try_sum("wait_time").alias("wait_time")]


def live_hours(kept: DataFrame) -> DataFrame:
    """Kept live trips (a stream or a table) summed by pickup zone and clock hour; a late trip counts in its own hour."""
    return kept.groupBy("pickup_zone", F.date_trunc("hour", "pickup_datetime").alias("hour_start")).agg(*_waits())


def usual_hours(kept: DataFrame, year: int) -> DataFrame:
    """A year's kept trips by pickup zone and hour of day: trips a day, and the mean wait in minutes."""
    first, end = F.make_timestamp(*map(F.lit, (year, 1, 1, 0, 0, 0))), F.make_timestamp(*map(F.lit, (year + 1, 1, 1, 0, 0, 0)))
    days = 366 if year % 4 == 0 and (year % 100 or year % 400 == 0) else 365
    own = kept.where((F.col("pickup_datetime") >= first) & (F.col("pickup_datetime") < end))
    return own.groupBy("pickup_zone", "hour_in_day").agg(*_waits()).select(
        "pickup_zone", "hour_in_day", (F.col("trips") / days).alias("usual_trips"), _minutes().alias("usual_wait_min"))


def _minutes() -> F.Column:
    return F.when(F.col("waits") > 0, F.col("wait_time") / F.col("waits") / 60)


def compared(live: DataFrame, usual: DataFrame) -> DataFrame:
    """Each live hour with what is usual at its hour of day; a zone without past trips there has 0 of them."""
    live = live.select(*KEYS, "trips", _minutes().alias("avg_wait_min"), F.hour("hour_start").cast("bigint").alias("hour_in_day"))
    return live.join(sized_broadcast(usual), ["pickup_zone", "hour_in_day"], "left").select(
        *KEYS, "trips", "avg_wait_min", F.coalesce("usual_trips", F.lit(0.0)).alias("usual_trips"), "usual_wait_min")
