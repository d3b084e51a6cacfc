"""Round trips and bound checks for jobs whose result no SQL states."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ridelens.functions.measures import be_bytes_to_long, long_to_be_bytes
from ridelens.operators import audits as au
from ridelens.operators import messages as msg
from ridelens.operators import serving as sv
from ridelens.operators.enrich import kept_trips
from ridelens.operators.paging import page
from ridelens.plans import analytics, audits, speed
from ridelens.plans.batch import route_hourly_of
from ridelens.rules import COMPAT
from ridelens.schemas import TRIP_COLUMNS
from ridelens.sources.tables import read_trips, read_zones

from .conftest import data_dir


def test_counter_cells_round_trip(spark):
    d = data_dir("odd")
    compat = route_hourly_of(read_trips(spark, d), read_zones(spark, d), COMPAT)
    cells = sv.summary_to_cells(compat)
    assert cells.where(F.octet_length("cell") != 8).count() == 0
    cells_as_store = cells.select("row_key", F.col("column_name").alias("qualifier"),
                                  F.lit(dt.datetime(2023, 1, 1)).alias("version_ts"),
                                  F.col("cell").alias("cell_value"))
    back = au.cells_to_summary(cells_as_store)
    want = compat.drop("carrier", "pickup_zone", "dropoff_zone", "hour_in_day")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.select(*back.columns).collect()))


def test_extreme_counters_round_trip(spark):
    vals = [0, 1, 200, -2, 2**63 - 1, -(2**63), 128, -129]
    df = spark.createDataFrame([(v,) for v in vals], "v bigint")
    got = [r[0] for r in df.select(be_bytes_to_long(long_to_be_bytes("v"))).collect()]
    assert got == vals
    raw = spark.createDataFrame([(bytes([0x80, 0, 0, 0, 0, 0, 0, 1]),), (bytes([0, 0, 0, 5]),)], "b binary")
    assert [r[0] for r in raw.select(be_bytes_to_long("b")).collect()] == [-(2**63) + 1, None]


def test_trips_to_messages_round_trip(spark):
    d = data_dir("odd")
    trips = read_trips(spark, d)
    encoded = msg.trips_to_messages(trips)
    feed = encoded.select(F.monotonically_increasing_id().alias("msg_offset"),
                          F.lit(0).alias("topic_partition"),
                          F.current_timestamp().alias("broker_time"), "value")
    back = msg.typed_messages(feed).select(*TRIP_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, trips.collect()), key=str)
    one = encoded.first()["value"]
    assert one.startswith('{"') and "null" not in one.replace('"null"', "")


def test_wait_quantiles_within_one_percent(spark):
    d = data_dir("sf0.01")
    kept = kept_trips(read_trips(spark, d), read_zones(spark, d)).where(F.col("wait_time").isNotNull())
    waits = {}
    for r in kept.select("carrier", "hour_in_day", "wait_time").collect():
        waits.setdefault((r[0], r[1]), []).append(r[2])
    got = analytics.route_wait_quantiles(spark, d).collect()
    assert len(got) == len(waits)
    for r in got:
        w = waits[(r["carrier"], r["hour_in_day"])]
        n = len(w)
        assert r["n"] == n
        for q, v in ((0.5, r["p50_wait"]), (0.9, r["p90_wait"])):
            assert v in w
            assert sum(1 for x in w if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in w if x < v) <= (q + 0.01) * n


def test_distinct_routes_within_five_percent(spark):
    d = data_dir("sf0.01")
    kept = kept_trips(read_trips(spark, d), read_zones(spark, d))
    exact = {r[0]: (r[1], r[2]) for r in kept.groupBy("carrier").agg(
        F.count_distinct("pickup_zone", "dropoff_zone", "hour_in_day"), F.count(F.lit(1))).collect()}
    for r in analytics.distinct_routes_approx(spark, d).collect():
        n, trips = exact[r["carrier"]]
        assert abs(r["approx_routes"] - n) <= 0.05 * n and r["trips"] == trips


def test_updates_fold_to_the_summary(spark):
    d = data_dir("odd")
    u = speed.speed_summary_updates(spark, d)
    cols = [c for c in u.columns if c not in ("batch_id",)]
    keys = ["carrier", "pickup_zone", "dropoff_zone", "hour_in_day"]
    latest = u.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), "batch_id").alias("v"))
    latest = latest.select(*keys, "v.*")
    want = speed.speed_layer_summary(spark, d)
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, want.select(*latest.columns).collect()))


def test_pages_are_slices_of_the_sorted_table(spark):
    d = data_dir("sf0.01")
    trips = read_trips(spark, d)
    ties = [F.asc_nulls_last(c) for c in TRIP_COLUMNS if c != "request_datetime"]
    everything = [tuple(r) for r in trips.orderBy(F.asc_nulls_last("request_datetime"), *ties).collect()]
    last = len(everything) // 1000
    for number in (0, 3, last, last + 1):
        found = page(trips, "request_datetime", ties, 1000, number)
        assert "TakeOrdered" not in found._jdf.queryExecution().toString()
        rows = sorted(found.collect(), key=lambda r: r["position"])
        assert [r["position"] for r in rows] == list(range(number * 1000 + 1, number * 1000 + 1 + len(rows)))
        assert [tuple(r)[1:] for r in rows] == everything[number * 1000:(number + 1) * 1000]
    assert audits.page_trips(spark, d, page_number=5, page_size=5000).count() == 0


def test_round_half_away_exact(spark):
    from ridelens.functions.measures import round_ratio_2dp
    cases = [(1005, 1000, 0.01), (-1005, 1000, -0.01), (1, 2, 0.01), (-1, 2, -0.01), (5, 3, 0.02),
             (0, 7, 0.0), (10, 0, None), (123456789, 1, 1234567.89)]
    df = spark.createDataFrame([(n, d_) for n, d_, _ in cases], "n bigint, d bigint")
    got = [r[0] for r in df.select(round_ratio_2dp("n", "d")).collect()]
    for g, (_, _, w) in zip(got, cases):
        assert (g is None and w is None) or math.isclose(g, w)


def test_quarantine_reasons(spark):
    """Feed values made up for the test: one of each kind of undecodable message."""
    from ridelens.schemas import FEED_SCHEMA
    values = [None, "", '{"hvfhs_license_num":"HV0003","tolls":"6', "[1,2]", '"text"', "123", "null",
              '{"hvfhs_license_num":"HV0003","extra":{"n":1},"trip_time":" 600 "}']
    t = dt.datetime(2023, 1, 1)
    feed = spark.createDataFrame([(i, 0, t, v) for i, v in enumerate(values)], FEED_SCHEMA)
    reasons = {r["msg_offset"]: r["reason"] for r in msg.quarantine(feed).collect()}
    assert reasons == {0: "null_value", 1: "malformed", 2: "malformed", 3: "not_object",
                       4: "not_object", 5: "not_object", 6: "not_object"}
    decoded = msg.decode_messages(feed).collect()
    assert [r["msg_offset"] for r in decoded] == [7]
    assert decoded[0]["trip_time"] == " 600 " and decoded[0]["tolls"] is None
    typed = msg.typed_messages(feed).first()
    assert typed["trip_time"] == 600 and typed["hvfhs_license_num"] == "HV0003"
