"""From landed files to stored reports, and the speed layer's reset.  Files and messages are the tables' or made up."""

import os
import tempfile

from pyspark.sql import functions as F

from ridelens.operators import messages as msg
from ridelens.operators.serving import route_report
from ridelens.plans import audits, batch, speed
from ridelens.schemas import FEED_SCHEMA
from ridelens.operators.aggregate import merge_layers
from ridelens.sources.tables import read_feed, read_zones
from ridelens.streaming import speed_layer as sl

from .conftest import data_dir


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(map(str, df.collect()))


def _land(lines, folder):
    pages = {}
    for r in lines.dropDuplicates(["file_name", "line_no"]).orderBy("file_name", "line_no").collect():
        pages.setdefault(r["file_name"], []).append(r["line"] + "\n")
    for name, own in pages.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.writelines(own)


def test_route_view_is_a_managed_table(spark):
    batch.route_hourly_view(spark, data_dir("sf0.001"))
    rows = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED route_hourly").collect()}
    assert (rows["Type"], rows["Provider"].lower()) == ("MANAGED", "orc")


def test_lookup_maps_share_one_table_that_keeps_other_keys(spark):
    d = data_dir("sf0.001")
    first = audits.publish_lookup_maps(spark, d).count()
    tables = {t.name for t in spark.catalog.listTables()}
    assert audits.publish_lookup_maps(spark, data_dir("odd")).count() > 0
    assert {t.name for t in spark.catalog.listTables()} == tables
    assert spark.table("lookup_maps").count() >= first


def test_reset_deletes_old_totals_and_starts_anew_after_the_cut(spark):
    d, root, inbox = data_dir("sf0.001"), _scratch(), _scratch()
    feed, zones = read_feed(spark, d), read_zones(spark, d)
    cut = feed.agg(F.percentile_approx("msg_offset", 0.5)).first()[0]
    feed.where(F.col("msg_offset") <= cut).coalesce(1).write.mode("append").parquet(inbox)

    def run():
        stream = spark.readStream.schema(FEED_SCHEMA).parquet(inbox)
        started = sl.start_next_run(spark, stream, zones, root, available_now=True)
        started.wait()
        return started.table

    old = run()
    old.compact(spark)
    assert old.read(spark).count() > 0
    empty = speed.reset_speed_layer(spark, "speed_summary_probe", root, cut)
    assert empty.count() == 0 and empty.columns[0] == "hourly_route"
    left = {os.path.relpath(path, old.root).split("/")[0] for path, _, files in os.walk(old.root) if files}
    assert left <= {"log", "quarantine"}  # what happened stays on record
    feed.where(F.col("msg_offset") > cut).coalesce(1).write.mode("append").parquet(inbox)
    new = run()
    assert new.root != old.root
    assert _rows(new.read(spark)) == _rows(sl.speed_summary(feed.where(F.col("msg_offset") > cut), zones))


def test_numbers_keep_their_text_and_parts_are_summed_before_truncation(spark):
    """Made-up messages with numbers instead of strings, and a price of fractions of cents."""
    values = ['{"tolls": 1.50, "bcf":1e3,"tips":"a: 12, \\"x\\": 5, b","trip_time":-0, "wav_match_flag": true}',
              '{"tolls": 012}', '{"tolls":1}x']
    feed = spark.createDataFrame([(k, 0, None, v) for k, v in enumerate(values)], FEED_SCHEMA)
    got = msg.decode_messages(feed).select("msg_offset", "tolls", "bcf", "tips", "trip_time", "wav_match_flag").collect()
    assert [tuple(r) for r in got] == [(0, "1.50", "1e3", 'a: 12, "x": 5, b', "-0", "true")]
    text = ('{"hvfhs_license_num":"HV0003","pickup_datetime":"2023-01-01T00:00:00.000","request_datetime":"x",'
            '"pulocationid":"1","dolocationid":"1","base_passenger_fare":"%s","tips":"%s"}')
    feed = spark.createDataFrame([(0, 0, None, text % ("10.999", "0")), (1, 0, None, text % ("0.995", "0.005")),
                                  (2, 0, None, text % ("-2.5", "1"))], FEED_SCHEMA)
    zones = spark.createDataFrame([("1", "b", "z", "s")], "locationid string, borough string, zone string, service_zone string")
    found = msg.compat_increments(msg.admit(msg.decode_messages(feed)), zones).orderBy("msg_offset").collect()
    assert [r["total_revenue"] for r in found] == [10, 1, -1]
