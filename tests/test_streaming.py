"""The speed layer over a feed landed in several files: several micro-batches,
restart from the checkpoint, and a replayed micro-batch."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ridelens.operators import messages as msg
from ridelens.plans import batch, serving, speed
from ridelens.schemas import FEED_SCHEMA, ZONE_SCHEMA, struct_of
from ridelens.sources.tables import read_feed, read_zones
from ridelens.streaming import speed_layer as sl
from ridelens.streaming.batch_log import read_batch_log
from ridelens.streaming.keyed_table import KeyedSummaryTable

from .conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landed(spark):
    """The sf0.01 feed split by offset into four files, the last held back."""
    d = data_dir("sf0.01")
    feed = read_feed(spark, d)
    bounds = feed.select(F.percentile_approx("msg_offset", [0.25, 0.5, 0.75])).first()[0]
    cuts = [-1] + list(bounds) + [10**18]
    folder = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    parts = []
    for i in range(4):
        part = feed.where((F.col("msg_offset") > cuts[i]) & (F.col("msg_offset") <= cuts[i + 1]))
        path = os.path.join(folder, f"stage{i}")
        part.coalesce(1).write.parquet(path)
        parts.append(path)
    return d, feed, parts


def _land(parts, folder, n):
    import shutil
    for i in range(n):
        for f in os.listdir(parts[i]):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(folder, f"p{i}.parquet")):
                shutil.copy(os.path.join(parts[i], f), os.path.join(folder, f"p{i}.parquet"))


def test_micro_batches_restart_and_replay(spark, landed):
    d, feed, parts = landed
    zones = read_zones(spark, d)
    inbox = tempfile.mkdtemp(prefix="run-inbox-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-speed-", dir="/tmp")
    ckpt = os.path.join(out, "checkpoint")

    def run():
        stream = sl.read_feed_files(spark, inbox, "*.parquet", max_files_per_trigger=1)
        r = sl.start_speed_layer(spark, stream, zones, os.path.join(out, "summary"), ckpt, available_now=True,
                                 compact_every=2)
        r.wait()
        assert r.query.exception() is None
        return r.table

    def expected(n_files):
        landed_feed = spark.read.schema(FEED_SCHEMA).parquet(*[os.path.join(inbox, f"p{i}.parquet")
                                                               for i in range(n_files)])
        return _rows(sl.speed_summary(landed_feed, zones))

    _land(parts, inbox, 3)
    table = run()
    assert table.updates(spark).select("batch_id").distinct().count() == 3
    assert _rows(table.read(spark)) == expected(3)
    # Batch 2 compacted batches 0 to 2 into one base version.
    assert os.path.isdir(os.path.join(out, "summary", "base", "upto=2"))

    # Restart after more of the feed has landed: only the new file is read.
    _land(parts, inbox, 4)
    table = run()
    assert table.updates(spark).select("batch_id").distinct().count() == 4
    assert _rows(table.read(spark)) == expected(4)

    # Lose the last commit: the restarted query replays that micro-batch,
    # which rewrites its own output and changes no total.
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    table = run()
    assert _rows(table.read(spark)) == expected(4)
    assert _rows(table.compact(spark)) == expected(4)

    # The layer has logged its own micro-batches, the repeated one as a second attempt.
    log = read_batch_log(spark, os.path.join(out, "summary", "log")).cache()
    assert sorted((r["batch_id"], r["attempt"]) for r in log.collect()) == [(0, 1), (1, 1), (2, 1), (3, 1), (3, 2)]
    assert log.where("finished_at > triggered_at").count() == 5
    lag = msg.batch_lag(log, feed).collect()
    assert sum(r["messages"] for r in lag) == feed.count() and all(r["oldest_unprocessed"] for r in lag)

    # The whole feed in one file gives the same totals as the stream.
    assert expected(4) == _rows(sl.speed_summary(feed, zones))


def test_archive_and_quarantine_once(spark, landed):
    """File sinks list each message once even when the stream runs twice."""
    d, feed, parts = landed
    inbox = tempfile.mkdtemp(prefix="run-inbox-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-archive-", dir="/tmp")
    _land(parts, inbox, 4)
    for _ in range(2):
        q = (msg.typed_messages(sl.read_feed_files(spark, inbox, "*.parquet", max_files_per_trigger=2))
             .writeStream.format("parquet").option("path", os.path.join(out, "trips"))
             .option("checkpointLocation", os.path.join(out, "ck")).trigger(availableNow=True).start())
        q.awaitTermination()
    archived = spark.read.parquet(os.path.join(out, "trips"))
    assert archived.count() == msg.typed_messages(feed).count()
    assert archived.select("msg_offset").distinct().count() == archived.count()


def test_unfinished_micro_batches_are_invisible(spark):
    root = tempfile.mkdtemp(prefix="run-keyed-", dir="/tmp")
    table = KeyedSummaryTable(root, ["k"], struct_of([("k", "string"), ("n", "bigint")]), compact_every=0)
    for batch_id in (0, 99, 100, 101):
        table.write_batch(spark.createDataFrame([("a", batch_id), (str(batch_id), 1)], "k string, n bigint"), batch_id)
    # As if the writer had died before the last batch was complete.
    os.remove(os.path.join(root, "updates", "segment=1", "batch_id=101", "_SUCCESS"))
    want = [("0", 1), ("100", 1), ("99", 1), ("a", 100)]
    assert sorted(map(tuple, table.read(spark).collect())) == want
    assert sorted(map(tuple, table.compact(spark).collect())) == want
    table.write_batch(spark.createDataFrame([("a", 7)], "k string, n bigint"), 101)
    assert table.updates(spark, after=100).count() == 1
    assert dict(map(tuple, table.read(spark).collect()))["a"] == 7


def test_report_from_stored_summaries(spark, landed):
    """Layers stored by the batch build and the speed layer answer as those computed from trips and messages do."""
    d = landed[0]
    out = tempfile.mkdtemp(prefix="run-report-", dir="/tmp")
    batch.batch_layer_build(spark, d, out_root=out, prefix="stored")
    run = sl.start_speed_layer(spark, speed.feed_stream(spark, d), read_zones(spark, d), f"{out}/speed", f"{out}/ck",
                               available_now=True)
    run.wait()
    assert spark.read.parquet(f"{out}/speed/quarantine").count() == msg.quarantine(read_feed(spark, d)).count()
    merged = serving.published_layers(spark, out, f"{out}/speed", "stored")
    assert _rows(merged) == _rows(serving.merged_layers(spark, d).select(*merged.columns))
    assert "trip_records" not in merged._jdf.queryExecution().toString()


def test_batch_lag_matches_a_plain_loop(spark):
    d = data_dir("sf0.001")
    log = spark.read.parquet(f"{d}/speed_batches.parquet").collect()
    feed = read_feed(spark, d).select("msg_offset", "broker_time").collect()
    got = {r["batch_id"]: r for r in speed.speed_layer_lag(spark, d).collect()}
    assert set(got) == {r["batch_id"] for r in log}
    for batch_id, row in got.items():
        runs = [r for r in log if r["batch_id"] == batch_id]
        spans = {(r["first_offset"], r["last_offset"]) for r in runs if None not in (r["first_offset"], r["last_offset"])}
        times = {m["msg_offset"]: m["broker_time"] for m in feed if any(a <= m["msg_offset"] <= b for a, b in spans)}
        started, oldest = min(r["triggered_at"] for r in runs), min(times.values(), default=None)
        ended = min((r["finished_at"] for r in runs if r["finished_at"]), default=None)
        delay = (ended - oldest) // dt.timedelta(seconds=1) if ended and oldest else None
        in_time = ended is not None and ended - started <= dt.timedelta(seconds=5)
        assert tuple(row) == (batch_id, len(times), oldest, started, ended, delay, in_time)


@pytest.fixture(scope="module")
def feed_in_files(spark):
    """A data folder whose feed table is a folder of several files. The messages are made up for this test."""
    d = tempfile.mkdtemp(prefix="run-tables-", dir="/tmp")
    trip = ('{"hvfhs_license_num":"HV0003","request_datetime":"2022-03-01T10:00:00.000",'
            '"pickup_datetime":"2022-03-01T10:05:00.000","pulocationid":"1","dolocationid":"2","tolls":"1.50"}')
    rows = [(n, 0, dt.datetime(2022, 3, 1, 11, n), "cut off {" if n % 4 == 3 else trip) for n in range(12)]
    spark.createDataFrame(rows, FEED_SCHEMA).repartition(3).write.parquet(f"{d}/trip_messages.parquet")
    msg.typed_messages(read_feed(spark, d), keep=[]).limit(5).write.parquet(f"{d}/trip_records.parquet")
    spark.createDataFrame([("1", "Queens", "A", "x"), ("2", "Queens", "B", "x")], ZONE_SCHEMA).write.parquet(f"{d}/zone_lookup.parquet")
    return d


@pytest.fixture(scope="module")
def feed_without_files():
    """A data folder whose feed table is a folder that no message has reached yet."""
    d = tempfile.mkdtemp(prefix="run-tables-", dir="/tmp")
    os.mkdir(f"{d}/trip_messages.parquet")
    return d


def test_archive_of_a_feed_in_several_files(spark, feed_in_files, feed_without_files):
    want = _rows(speed.type_messages(spark, feed_in_files).select("msg_offset", "tolls"))
    assert len(want) == 9
    assert _rows(speed.archive_feed_trips(spark, feed_in_files).select("msg_offset", "tolls")) == want
    assert speed.archive_feed_trips(spark, feed_without_files).count() == 0


def test_quarantine_of_a_feed_in_several_files(spark, feed_in_files, feed_without_files):
    set_aside = speed.message_quarantine(spark, feed_in_files).select("msg_offset", "reason", "value")
    assert _rows(set_aside) == [(n, "malformed", "cut off {") for n in (3, 7, 11)]
    assert speed.message_quarantine(spark, feed_without_files).count() == 0


@pytest.mark.parametrize("cut_offset", [-1, 5, 11])
def test_handover_of_a_feed_in_several_files(spark, feed_in_files, cut_offset):
    """Wherever the feed is cut, the 9 messages that decode and the 5 stored trips count once."""
    merged = speed.layer_handover(spark, feed_in_files, cut_offset)
    assert _rows(merged.select("hour_in_day", "tolls_count", "total_tolls")) == [(10, 14, 21.0)]
