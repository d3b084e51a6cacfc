"""Columnar tables of a data folder, read under their declared schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with the declared schema keeps column pruning and filter push-down at
the scan and fails loudly if a file drifts from the schema.
"""

from pyspark.sql import DataFrame, SparkSession

from ..schemas import (
    CELL_SCHEMA,
    CSV_LINE_SCHEMA,
    FEED_SCHEMA,
    REQUEST_SCHEMA,
    TRIP_SCHEMA,
    ZONE_SCHEMA,
)

TABLE_SCHEMAS = {
    "trip_records": TRIP_SCHEMA,
    "zone_lookup": ZONE_SCHEMA,
    "trip_messages": FEED_SCHEMA,
    "route_requests": REQUEST_SCHEMA,
    "store_cells": CELL_SCHEMA,
    "trip_csv_lines": CSV_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder under its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_records")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_lookup")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_messages")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_requests")


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_cells")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_csv_lines")


def read_orc(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan an ORC dataset, under a declared schema when one is given."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.orc(path)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan a Parquet dataset under a declared schema; narrower integer
    columns written by other tools widen on read."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)
