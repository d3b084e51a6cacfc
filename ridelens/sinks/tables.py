"""Catalog tables written as immutable versions.

Every write goes to a new version folder under the table's root, and the
catalog table, which is a managed one, is then pointed at it.  Readers therefore
see either the old or the new contents, never a half-written table; a rerun writes
another version instead of deleting files; and a keyed upsert can read the current
version while writing the next.
"""

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Folders written by this process; only these may be purged by a reset.
_CREATED_PATHS: set[str] = set()

log = logging.getLogger(__name__)


def _version_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def point_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", schema=None) -> None:
    """Register ``name`` over ``path``, or repoint it there in one catalog step.
    With a ``schema`` the table is declared with it, so a location that holds
    no files yet reads as an empty table."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, source=fmt, schema=schema or spark.read.format(fmt).load(path).schema)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")


def folders(spark: SparkSession, path: str, finished: bool = True) -> list[str]:
    """Names of the folders under ``path``, by default only those whose write has ended."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = [st.getPath() for st in fs.listStatus(hpath) if st.isDirectory()]
    return [p.getName() for p in found
            if not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]


def read_newest(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The newest version of a table stored under ``root``, also by another process."""
    versions = folders(spark, f"{root.rstrip('/')}/{name}")
    if not versions:
        raise FileNotFoundError(f"no table {name} has been stored under {root}")
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}/{max(versions)}")


def write_version(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                  sort_keys=None, partition_by=None) -> str:
    """Write ``df`` as a new version folder and return its path.

    With ``sort_keys`` the rows are range-partitioned and sorted by key, so
    Parquet row-group statistics let point lookups skip most of the table.
    """
    path = _version_path(root, name)
    out = df
    if sort_keys:
        out = out.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    w = out.write.format(fmt).mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    _CREATED_PATHS.add(path)
    return path


def overwrite_table(df: DataFrame, name: str, root: str, fmt: str = "parquet",
                    sort_keys=None, partition_by=None) -> DataFrame:
    """Replace a catalog table's contents with ``df`` (a full rebuild)."""
    spark = df.sparkSession
    path = write_version(df, root, name, fmt, sort_keys, partition_by)
    point_table(spark, name, path, fmt)
    return spark.table(name)


def append_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Append ``df`` at ``path`` and register it as table ``name``."""
    spark = df.sparkSession
    df.write.format(fmt).mode("append").save(path)
    _CREATED_PATHS.add(path)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def publish_keyed(df: DataFrame, name: str, root: str, keys, fmt: str = "parquet",
                  rebuild: bool = False) -> DataFrame:
    """Publish rows by key: rows whose key already exists are replaced, other
    existing rows stay.  ``rebuild`` replaces the whole table instead.

    The result is written sorted by key as a new version; the upsert is one
    anti-join of the current version against the new keys plus a union.
    """
    spark = df.sparkSession
    if rebuild or not spark.catalog.tableExists(name):
        return overwrite_table(df, name, root, fmt, sort_keys=keys)
    current = spark.table(name)
    kept = current.join(df.select(*keys).distinct(), list(keys), "left_anti")
    merged = kept.unionByName(df.select(*current.columns))
    return overwrite_table(merged, name, root, fmt, sort_keys=keys)


def recreate_table(spark: SparkSession, name: str, schema, root: str,
                   fmt: str = "parquet", purge: bool = False) -> DataFrame:
    """Drop a table and declare it again, empty, under its schema.

    With ``purge`` the dropped table's files are deleted too, but only when
    this process wrote them; anything else is left in place and simply no
    longer referenced.
    """
    if spark.catalog.tableExists(name):
        old = [r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
               if r["col_name"] == "Location"]
        # Dropping a managed table deletes what it points to: nothing, unless a purge does so here.
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_version_path(root, name)}'")
        spark.sql(f"DROP TABLE {name}")
        if purge and old:
            purge_created(spark, old[0])
    empty = spark.createDataFrame([], schema)
    path = write_version(empty, root, name, fmt)
    point_table(spark, name, path, fmt)
    return spark.table(name)


def note_created(path: str) -> None:
    """Remember a folder that this process has written, so that it may be purged."""
    _CREATED_PATHS.add(path)


def _plain(path: str) -> str:
    return path.replace("file:", "").replace("///", "/").rstrip("/") + "/"


def purge_created(spark: SparkSession, root: str) -> None:
    """Delete the folders at and under ``root`` that this process has written; all others stay."""
    for path in [p for p in _CREATED_PATHS if _plain(p).startswith(_plain(root))]:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
        _CREATED_PATHS.discard(path)


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """The table's columns with 1-based position and Spark type name, read
    from the catalog's schema of the table (metadata only, no scan)."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns, format, location and properties of a table after a load."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}")


def log_description(spark: SparkSession, name: str) -> str:
    """Describe a table that has just been loaded, in the log: its format and its columns with their types."""
    rows = {r["col_name"]: r["data_type"] for r in describe_table(spark, name).collect()}
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spark.table(name).schema)
    text = f"{name} ({rows.get('Provider')}, {rows.get('Type', '').lower()}): {columns}"
    log.info("loaded %s", text)
    return text


def register_views(**dfs: DataFrame) -> None:
    """Expose DataFrames to ad hoc SQL under the given names."""
    for name, df in dfs.items():
        df.createOrReplaceTempView(name)
