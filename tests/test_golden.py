"""Hand-worked cases: nine batch trips and seven feed messages, with the
expected summaries and merged reports under both arithmetic profiles.

All rows are made up for the test."""

import datetime as dt
import math

import pytest

from ridelens.operators import aggregate as agg
from ridelens.operators import serving as sv
from ridelens.plans.batch import route_hourly_of
from ridelens.rules import COMPAT
from ridelens.schemas import FEED_SCHEMA, REQUEST_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA, ZONE_SCHEMA
from ridelens.streaming.speed_layer import compat_speed_summary, speed_summary

ZONES = [("1", "North", "Alder", "core"), ("2", "North", "Birch", "core"),
         ("3", "South", "Cedar, East", "outer"), ("4", "South", "Cedar, East", "outer")]

USED = ["hvfhs_license_num", "request_datetime", "pickup_datetime", "pulocationid", "dolocationid",
        "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge",
        "airport_fee", "tips"]

TRIPS = """HV0003,2022-01-03 08:00:00,2022-01-03 08:05:00,1,2,600,20.00,0,0.60,1.78,2.75,0,3.00
HV0003,2022-01-04 08:28:00,2022-01-04 08:30:00,1,2,900,30.00,6.55,0.90,2.66,2.75,0,0
HV0003,2022-01-05 07:58:00,2022-01-05 08:01:00,1,2,,10.00,0,0.30,0.89,2.75,0,
HV0005,2022-01-03 23:55:00,2022-01-03 23:59:59,3,1,1200,40.00,0,1.20,3.55,0,2.50,5.00
HV0005,2022-01-04 23:11:00,2022-01-04 23:10:00,4,1,1500,45.00,0,1.35,3.99,0,2.50,0
HV0009,2022-01-03 23:58:00,2022-01-04 00:02:00,2,2,300,8.00,0,0.24,0.71,0,0,0
HV0003,2022-01-03 09:00:00,2022-01-03 09:01:00,999,2,60,5.00,0,0,0,0,0,0
,2022-01-03 09:00:00,2022-01-03 09:01:00,1,2,60,5.00,0,0,0,0,0,0
HV0003,2022-01-03 09:00:00,,1,2,60,5.00,0,0,0,0,0,0"""

MESSAGES = [
    '{"hvfhs_license_num":"HV0003","request_datetime":"2022-02-01T08:10:00.000","pickup_datetime":"2022-02-01T08:14:00.000","pulocationid":"1","dolocationid":"2","trip_time":"720","base_passenger_fare":"25.00","tolls":"6.55","bcf":"0.75","sales_tax":"2.22","congestion_surcharge":"2.75","airport_fee":"0","tips":"4.00"}',
    '{"hvfhs_license_num":"HV0003","request_datetime":"2022-02-01T08:40:00.000","pickup_datetime":"2022-02-01T08:41:00.000","pulocationid":"1","dolocationid":"2","trip_time":"12.5","base_passenger_fare":"15.00","tolls":"0","bcf":"0.45","sales_tax":"1.33","congestion_surcharge":"2.75","airport_fee":"0"}',
    '{"hvfhs_license_num":"HV0009","request_datetime":"2022-02-01T00:10:00.000","pickup_datetime":"2022-02-01T00:12:00.000","pulocationid":"2","dolocationid":"2","trip_time":"360","base_passenger_fare":"9.00","extra":"x"}',
    '{"hvfhs_license_num":"HV0005","request_datetime":"2022-02-01T09:00:00.000","pickup_datetime":"2022-02-01T09:03:00.000","pulocationid":"999","dolocationid":"1","base_passenger_fare":"12.00"}',
    '{"hvfhs_license_num":"HV0004","request_datetime":"2022-02-01T10:00:00.000","pickup_datetime":"soon","pulocationid":"1","dolocationid":"2","base_passenger_fare":"7.00"}',
    '{"hvfhs_license_num":"HV0002","request_datetime":"2022-02-01T12:00:00.000","pickup_datetime":"2022-02-01T12:02:00.000","pulocationid":"2","dolocationid":"1","trip_time":"480"}',
    '{not json',
]

COMPAT_BATCH = {
    "Uber|Alder|Birch|8": (3, 8, 6, 70, 1500, 600),
    "Lyft|Cedar, East|Alder|23": (2, 0, 0, 105, 2700, 239),
    "HV0009|Birch|Birch|0": (1, 0, 0, 8, 300, 240),
}
COMPAT_SPEED = {
    "Uber|Alder|Birch|8": (2, 4, 6, 60, 720, 300000),
    "null|Birch|Birch|0": (1, 0, 0, 9, 360, 120000),
    "Lyft|null|Alder|9": (1, 0, 0, 12, 0, 180000),
    "Via|Alder|Birch|0": (1, 0, 0, 7, 0, -1643709600000),
}
COMPAT_REPORT = {
    "Uber|Alder|Birch|8": (2.33, 2.5, 26.67, 7.17, 1251.67),
    "Lyft|Cedar, East|Alder|23": (0, 0, 52.5, 22.5, 1.99),
    "HV0009|Birch|Birch|0": (0, 0, 8, 5, 4),
    "null|Birch|Birch|0": (0, 0, 9, 6, 2000),
    "Lyft|null|Alder|9": (0, 0, 12, 0, 3000),
    "Via|Alder|Birch|0": (0, 0, 7, 0, -27395160000),
}
UNIFIED_REPORT = {
    "Uber|Alder|Birch|8": (2.75, 2.62, 37.42, 12.33, 3),
    "Lyft|Cedar, East|Alder|23": (0, 0, 52.55, 22.5, 1.99),
    "HV0009|Birch|Birch|0": (0, 0, 8.95, 5.5, 3),
    "Juno|Birch|Alder|12": (None, None, None, 8, 2),
}
AVGS = ["avg_congestion_surcharge", "avg_tolls", "avg_price", "avg_trip_time_min", "avg_wait_time_min"]


def _value(name, text):
    if text == "":
        return None
    if name in ("request_datetime", "pickup_datetime"):
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    if name in ("pulocationid", "dolocationid", "trip_time"):
        return int(text)
    if name == "hvfhs_license_num":
        return text
    return float(text)


@pytest.fixture(scope="module")
def inputs(spark):
    zones = spark.createDataFrame(ZONES, ZONE_SCHEMA)
    rows = []
    for line in TRIPS.splitlines():
        vals = dict(zip(USED, line.split(",")))
        rows.append(tuple(_value(c, vals[c]) if c in vals else None for c in TRIP_COLUMNS))
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    t0 = dt.datetime(2022, 2, 2)
    feed = spark.createDataFrame([(i, 0, t0, v) for i, v in enumerate(MESSAGES)], FEED_SCHEMA)
    return trips, zones, feed


def _requests(spark, keys):
    rows = []
    for i, k in enumerate(keys):
        c, p, d, h = [None if x == "null" else x for x in k.split("|")]
        rows.append((i, dt.datetime(2023, 1, 1), c, p, d, h))
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=1e-9)


def test_compat_summaries(inputs):
    trips, zones, feed = inputs
    batch = {r["hourly_route"]: r for r in route_hourly_of(trips, zones, COMPAT).collect()}
    speed = {r["hourly_route"]: r for r in compat_speed_summary(feed, zones).collect()}
    for got, want in ((batch, COMPAT_BATCH), (speed, COMPAT_SPEED)):
        assert set(got) == set(want)
        for k, (n, cs, tolls, rev, tt, wait) in want.items():
            r = got[k]
            assert [r[f"{m}_count"] for m in ["congestion_surcharge", "tolls", "revenue", "trip_time",
                                               "wait_time"]] == [n] * 5
            assert (r["total_congestion_surcharge"], r["total_tolls"], r["total_revenue"],
                    r["total_trip_time"], r["total_wait_time"]) == (cs, tolls, rev, tt, wait)


def test_compat_report(spark, inputs):
    trips, zones, feed = inputs
    keys = list(COMPAT_REPORT)
    report = sv.route_report_compat(_requests(spark, keys), route_hourly_of(trips, zones, COMPAT),
                                    compat_speed_summary(feed, zones))
    got = {r["request_id"]: r for r in report.collect()}
    for i, k in enumerate(keys):
        assert all(_close(got[i][a], w) for a, w in zip(AVGS, COMPAT_REPORT[k])), (k, got[i])


def test_unified_report(spark, inputs):
    trips, zones, feed = inputs
    merged = agg.merge_layers(route_hourly_of(trips, zones), speed_summary(feed, zones))
    keys = list(UNIFIED_REPORT) + ["Uber|Alder|Birch|08", "Via|Nowhere|Alder|1"]
    got = {r["request_id"]: r for r in sv.route_report(_requests(spark, keys), merged).collect()}
    for i, k in enumerate(keys):
        want = UNIFIED_REPORT.get(k, (None,) * 5)
        assert all(_close(got[i][a], w) for a, w in zip(AVGS, want)), (k, got[i])


def test_unified_report_does_not_depend_on_the_split(spark, inputs):
    """Moving every feed trip into the batch layer leaves the report unchanged."""
    from ridelens.operators import messages as msg
    trips, zones, feed = inputs
    feed_trips = msg.typed_messages(feed).select(*TRIP_COLUMNS)
    all_batch = route_hourly_of(trips.unionByName(feed_trips), zones)
    empty_speed = speed_summary(feed.limit(0), zones)
    split = agg.merge_layers(route_hourly_of(trips, zones), speed_summary(feed, zones)).drop("in_batch", "in_speed")
    whole = agg.merge_layers(all_batch, empty_speed).drop("in_batch", "in_speed")
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))
