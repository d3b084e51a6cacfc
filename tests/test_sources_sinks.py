"""Readers and writers: CSV folders, Parquet widening, versioned tables,
keyed upsert, append, recreate and describe.  All rows are made up for the
test."""

import datetime as dt
import os
import tempfile

import pytest

from ridelens.operators.dimensions import zone_map
from ridelens.plans import batch, serving
from ridelens.schemas import TRIP_COLUMNS, ZONE_SCHEMA
from ridelens.sinks import tables as tb
from ridelens.sources.tables import read_orc, read_parquet

from .conftest import data_dir


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_parquet_int_hour_widens_to_bigint(spark):
    d = _scratch()
    spark.createDataFrame([(5,)], "hour_in_day int").write.parquet(d + "/t")
    out = read_parquet(spark, d + "/t", "hour_in_day bigint")
    assert out.schema["hour_in_day"].dataType.simpleString() == "bigint" and out.first()[0] == 5


def test_versioned_overwrite_upsert_append_recreate(spark):
    root = _scratch()
    name = "keyed_probe"
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    tb.publish_keyed(first, name, root, ["k"], rebuild=True)
    second = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v bigint")
    got = dict(tb.publish_keyed(second, name, root, ["k"]).collect())
    assert got == {"a": 1, "b": 20, "c": 30}
    # A full rebuild replaces everything; a rerun changes nothing.
    tb.publish_keyed(second, name, root, ["k"], rebuild=True)
    assert dict(spark.table(name).collect()) == {"b": 20, "c": 30}
    tb.publish_keyed(second, name, root, ["k"], rebuild=True)
    assert dict(spark.table(name).collect()) == {"b": 20, "c": 30}
    orc = tb.overwrite_table(first, "orc_probe", root, fmt="orc")
    assert sorted(orc.collect()) == sorted(read_orc(spark, tb.write_version(first, root, "x", "orc")).collect())
    desc = {r["col_name"]: r["data_type"] for r in tb.describe_table(spark, "orc_probe").collect()}
    assert desc["k"] == "string" and "orc" in str(desc.get("Provider", "")).lower()
    path = os.path.join(root, "appended")
    tb.append_table(first, "append_probe", path)
    tb.append_table(first, "append_probe", path)
    assert spark.table("append_probe").count() == 4
    empty = tb.recreate_table(spark, name, "k string, v bigint", root, purge=True)
    assert empty.count() == 0 and empty.columns == ["k", "v"]


def test_register_views(spark):
    zones = spark.createDataFrame([("1", "North", "Alder", "core")], ZONE_SCHEMA)
    tb.register_views(probe_zones=zones)
    assert spark.sql("SELECT zone FROM probe_zones").first()[0] == "Alder"


def test_command_line_builds_the_batch_layer(spark):
    import subprocess
    import sys
    out = _scratch()
    from .conftest import data_dir
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    r = subprocess.run([sys.executable, "-m", "ridelens", "build-batch", "--data", data_dir("sf0.001"),
                        "--out", out], capture_output=True, text=True, timeout=600, cwd=_scratch(), env=env)
    assert r.returncode == 0, r.stderr[-2000:]
    assert "published" in r.stdout


def test_paged_source_reads_every_page_once(spark):
    """Pages of made-up trips behind file: URLs; the last page holds only a header."""
    from ridelens.sources.paged import find_end, read_paged
    d = _scratch()
    header = ",".join(TRIP_COLUMNS)
    n_rows, size = 23, 5
    for offset in range(0, 30, size):
        with open(os.path.join(d, f"page_{offset}.csv"), "w") as f:
            f.write(header + "\n")
            for i in range(offset, min(offset + size, n_rows)):
                f.write(f"HV0003,B{i},,2022-01-01 00:00:{i:02d}," + ",".join([""] * 20) + "\n")
    url = "file://" + d + "/page_{offset}.csv"
    assert find_end(url, size, 0) == 25
    got = read_paged(spark, url, page_size=size)
    assert got.count() == n_rows
    assert sorted(r[0] for r in got.select("dispatching_base_num").collect()) == sorted(f"B{i}" for i in range(n_rows))


def test_single_file_is_one_page(spark):
    """A made-up single CSV file read as a one-page endpoint."""
    from ridelens.sources.paged import read_paged
    d = _scratch()
    with open(os.path.join(d, "all.csv"), "w") as f:
        f.write(",".join(TRIP_COLUMNS) + "\n")
        for i in range(3):
            f.write(f"HV0005,B{i}," + ",".join([""] * 22) + "\n")
    assert read_paged(spark, "file://" + d + "/all.csv", page_size=2).count() == 3


def test_zone_map_last_write_wins_when_ordered(spark):
    rows = [("7", "B", "Zeta", "core", 1), ("7", "B", "Alpha", "core", 2), ("8", "B", None, "core", 3)]
    zones = spark.createDataFrame(rows, "locationid string, borough string, zone string, service_zone string, seq int")
    assert dict(zone_map(zones, order_by="seq").collect()) == {"7": "Alpha"}
    assert dict(zone_map(zones).collect()) == {"7": "Zeta"}


def test_command_line_speed_layer_until_caught_up(spark):
    import subprocess
    import sys
    from .conftest import data_dir
    from ridelens.streaming import speed_layer as sl
    from ridelens.streaming.keyed_table import KeyedSummaryTable
    out = _scratch()
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    r = subprocess.run([sys.executable, "-m", "ridelens", "speed-layer", "--data", data_dir("sf0.001"),
                        "--out", out, "--until-caught-up"], capture_output=True, text=True, timeout=600,
                       cwd=_scratch(), env=env)
    assert r.returncode == 0, r.stderr[-2000:]
    table = KeyedSummaryTable(f"{out}/speed/summary", sl.ROUTE_KEYS, sl.VIEW_SCHEMA)
    from ridelens.sources.tables import read_feed, read_zones
    want = sl.speed_summary(read_feed(spark, data_dir("sf0.001")), read_zones(spark, data_dir("sf0.001")))
    assert sorted(map(tuple, table.read(spark).collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("job", [batch.enrich_trips, batch.route_hourly_view, batch.batch_layer_build,
                                  serving.all_routes_report])
def test_jobs_replace_their_tables(spark, job):
    first = job(spark, data_dir("sf0.001"))
    n, tables = first.count(), {t.name for t in spark.catalog.listTables()}
    second = job(spark, data_dir("odd"))
    assert {t.name for t in spark.catalog.listTables()} == tables
    assert second.count() == job(spark, data_dir("odd")).count()
    assert first.count() == n  # what was read before stays readable
