"""Trips and route view stored by month, so that a month delivered again replaces the old one alone.

Each delivery of a month has its own folders, one for its trips and one for its part of
the view.  A small table names the delivery that counts for each month.  Replacing that
table switches trips and view together, and readers see either all of the old month or
all of the new one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators import aggregate as agg
from ..operators.enrich import kept_trips
from ..schemas import ROUTE_KEYS, TRIP_COLUMNS, TRIP_SCHEMA
from ..session import ensure_utc, new_run_dir, unique_name
from ..sinks.tables import overwrite_table, read_newest
from ..sources.csv_pages import typed_pages, with_fields
from ..sources.tables import read_csv_lines, read_trips, read_zones
from ..streaming.speed_layer import VIEW_SCHEMA

DEFAULT_MONTH = "2022-03"
NO_MONTH = "none"
_DELIVERIES = "month_deliveries"


def _month() -> F.Column:
    return F.coalesce(F.date_format("pickup_datetime", "yyyy-MM"), F.lit(NO_MONTH))


def _with_month(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("month", StringType())])


def _deliver(trips: DataFrame, zones: DataFrame, root: str) -> DataFrame:
    """Store a delivery of one or more months; returns the months with its name."""
    spark, delivery = trips.sparkSession, unique_name("delivery")
    path = f"{root}/{delivery}"
    trips.select(*TRIP_COLUMNS, _month().alias("month")).write.partitionBy("month").parquet(f"{path}/trips")
    stored = spark.read.schema(_with_month(TRIP_SCHEMA)).parquet(f"{path}/trips")
    keys = ["month", *ROUTE_KEYS]
    view = agg.publish_units(agg.raw_summary(kept_trips(stored, zones), keys=keys), keys=keys)
    # A few files for each month, whatever the number of tasks.
    view.repartition("month").write.partitionBy("month").parquet(f"{path}/view")
    return stored.select("month").distinct().withColumn("delivery", F.lit(delivery))


def _read(spark: SparkSession, root: str, part: str, schema: StructType) -> DataFrame:
    """The trips or the view's parts of all months, each from the delivery that counts."""
    months = read_newest(spark, root, _DELIVERIES).collect()  # a row for each calendar month
    own = None
    for delivery in sorted({r["delivery"] for r in months}):
        kept = [r["month"] for r in months if r["delivery"] == delivery]
        rows = spark.read.schema(_with_month(schema)).parquet(f"{root}/{delivery}/{part}").where(F.col("month").isin(kept))
        own = rows if own is None else own.unionByName(rows)
    return (spark.createDataFrame([], schema) if own is None else own).drop("month")


def store_by_month(trips: DataFrame, zones: DataFrame, root: str) -> None:
    """Store all trips and their view, month by month, replacing what was stored under ``root``."""
    ensure_utc(trips.sparkSession)
    overwrite_table(_deliver(trips, zones, root), _DELIVERIES, root)


def restate(trips: DataFrame, zones: DataFrame, root: str, month: str) -> None:
    """Replace one stored month by the given trips; those picked up in another month or at no known time are ignored.

    Neither the trips nor the view of other months are read.  A month without trips is
    left empty.
    """
    spark = trips.sparkSession
    ensure_utc(spark)
    new = _deliver(trips.where(_month() == month), zones, root)
    others = read_newest(spark, root, _DELIVERIES).where(F.col("month") != month)
    overwrite_table(others.unionByName(new).coalesce(1), _DELIVERIES, root)


def stored_trips(spark: SparkSession, root: str) -> DataFrame:
    """The stored trips of all months."""
    return _read(spark, root, "trips", TRIP_SCHEMA)


def stored_view(spark: SparkSession, root: str) -> DataFrame:
    """The route-hour view of all months, added up from its parts."""
    return agg.add_views(_read(spark, root, "view", VIEW_SCHEMA))


def restate_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The route-hour view after the landed pages have delivered one month of trips again."""
    root, zones = new_run_dir(spark, "trips_by_month"), read_zones(spark, data_dir)
    ensure_utc(spark)
    store_by_month(read_trips(spark, data_dir), zones, root)
    restate(typed_pages(with_fields(read_csv_lines(spark, data_dir))), zones, root, month)
    return stored_view(spark, root)
