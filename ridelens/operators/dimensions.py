"""Dimensions of the report form and the lookup maps of the speed layer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import zone_number
from ..rules import LICENCE_CARRIERS


def carriers(spark: SparkSession) -> DataFrame:
    """The licence-to-brand dimension (four rows)."""
    return spark.createDataFrame(LICENCE_CARRIERS, "code string, name string")


def hours(spark: SparkSession) -> DataFrame:
    """Hours of day 0 to 23 as bigint."""
    return spark.range(24).select(F.col("id").alias("hour_in_day"))


def zone_names(zones: DataFrame) -> DataFrame:
    """Distinct non-NULL zone names, compared by exact bytes."""
    return zones.where(F.col("zone").isNotNull()).select("zone").distinct()


def zone_map(zones: DataFrame, order_by: str | None = None) -> DataFrame:
    """One name per location id text among its non-NULL names: the last
    written by ``order_by`` when a column orders the rows, else the greatest
    by UTF-8 bytes.  Ids with only NULL names are absent."""
    named = zones.where(F.col("zone").isNotNull())
    pick = F.max_by("zone", order_by) if order_by else F.max("zone")
    return named.groupBy("locationid").agg(pick.alias("zone"))


def zone_map_by_number(zones: DataFrame) -> DataFrame:
    """The zone map keyed by integer id (ids matched as trimmed digits)."""
    m = zone_map(zones).select(zone_number("locationid").alias("zone_id"), "zone")
    return m.where(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(F.max("zone").alias("zone"))


def lookup_maps(spark: SparkSession, zones: DataFrame) -> DataFrame:
    """Licence map and zone map as (kind, code, name) rows keyed by code."""
    lic = carriers(spark).select(F.lit("licence").alias("kind"), "code", "name")
    zm = zone_map(zones).select(F.lit("zone").alias("kind"),
                                F.col("locationid").alias("code"), F.col("zone").alias("name"))
    return lic.unionByName(zm)


def query_options(spark: SparkSession, zones: DataFrame) -> DataFrame:
    """Selectable carriers, zone names and hours, each list in key byte order.

    Strings compare by UTF-8 bytes, so hours run 0, 1, 10, 11, ... as text.
    """
    c = carriers(spark).select(F.lit("carrier").alias("dimension"), F.col("name").alias("value"))
    z = zone_names(zones).select(F.lit("zone").alias("dimension"), F.col("zone").alias("value"))
    h = hours(spark).select(F.lit("hour").alias("dimension"),
                            F.col("hour_in_day").cast("string").alias("value"))
    opts = c.unionByName(z).unionByName(h)
    w = Window.partitionBy("dimension").orderBy("value")
    return opts.select("dimension", "value", F.row_number().over(w).alias("position"))
