"""Input that must not stop a job or lose data. All rows and pages here are made up for the tests."""

import json
import os
import tempfile

import pytest

from ridelens.operators import messages
from ridelens.schemas import TRIP_COLUMNS
from ridelens.sources import paged
from ridelens.sources.tables import read_zones
from ridelens.streaming.speed_layer import speed_summary

from .conftest import data_dir


def feed_of(spark, values):
    rows = [(i, 0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_offset long, topic_partition int, value string").selectExpr(
        "msg_offset", "topic_partition", "timestamp'2023-01-01' AS broker_time", "value")


def test_only_whole_json_objects_decode(spark):
    values = {"{'tolls':'1'}": "malformed", '{"tolls":"2"} trailing': "malformed", '{"tolls":"4"}{"tolls":"5"}': "malformed",
              '{"tolls":NaN}': "malformed", '{"tolls":"6"': "malformed", "": "malformed", "[1]": "not_object",
              "7": "not_object", '"x"': "not_object", None: "null_value", '{"tolls":"8"}': "ok", ' {"tolls" : "9"} ': "ok",
              '{"_end":"1","tolls":"10"}': "ok", "{}": "ok"}
    got = {r["value"]: r["decode_status"] for r in messages.with_parsed(feed_of(spark, list(values))).collect()}
    assert got == values
    decoded = messages.decode_messages(feed_of(spark, list(values)), keep=[]).collect()
    assert sorted(r["tolls"] or "" for r in decoded) == ["", "10", "8", "9"]


def test_absurd_numbers_leave_other_routes_alone(spark):
    zones = read_zones(spark, data_dir("sf0.001"))
    trip = {"hvfhs_license_num": "HV0003", "pickup_datetime": "2023-01-01T08:00:00.000",
            "request_datetime": "2023-01-01T07:55:00.000", "pulocationid": "132", "dolocationid": "4",
            "base_passenger_fare": "10.5", "tolls": "0", "bcf": "0", "sales_tax": "0", "congestion_surcharge": "0",
            "airport_fee": "0", "tips": "0", "trip_time": "60"}
    good = [trip, trip | {"trip_time": "120"}]
    bad = [trip | {"dolocationid": "5", "base_passenger_fare": "1e300"},
           trip | {"dolocationid": "5", "trip_time": "9223372036854775807"}, trip | {"dolocationid": "5", "trip_time": "1"}]
    alone = speed_summary(feed_of(spark, map(json.dumps, good)), zones).collect()
    both = speed_summary(feed_of(spark, map(json.dumps, good + bad)), zones).collect()
    assert len(alone) == 1 and len(both) == 2 and alone[0] in both
    other = next(r for r in both if r not in alone)
    assert other["total_trip_time"] is None and other["revenue_count"] == 2


def page_url(**pages):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for offset, rows in pages.items():
        with open(os.path.join(folder, f"page_{offset[1:]}.csv"), "w") as f:
            f.write("\n".join([",".join(TRIP_COLUMNS), *rows]) + "\n")
    return f"file://{folder}/page_{{offset}}.csv"


def test_unreachable_pages_fail_the_load(spark, monkeypatch):
    monkeypatch.setattr(paged, "RETRY_SECONDS", 0.0)
    url = page_url(p0=["HV0003" + "," * 23])
    with pytest.raises(Exception, match="No such file"):
        paged.read_paged(spark, url, page_size=1, stop=2).count()
    with pytest.raises(OSError):  # nothing listens there, so the end can't be found
        paged.find_end("http://127.0.0.1:9/?limit={limit}&offset={offset}", 5, 0)


def test_rows_with_other_field_counts_are_kept_aside(spark):
    url = page_url(p0=["HV0003" + "," * 23, "HV0003" + "," * 24, "short,row"], p3=[])
    rows = paged.read_paged_text(spark, url, page_size=3)
    assert paged.typed_rows(rows).count() == 1
    aside = [json.loads(r["bad_row"]) for r in paged.bad_rows(rows).collect()]
    assert sorted(map(len, aside)) == [2, 25]


def test_legacy_means_round_exact_halves_away_from_zero(spark):
    """51 over 40 is 1.275 exactly, and the mean of 1/4 and 3/200 is 0.1325."""
    from ridelens.operators.serving import REPORT_MEASURES, route_report_compat
    columns = ["hourly_route", *[c for m, _ in REPORT_MEASURES for c in (f"{m}_count", f"total_{m}")]]

    def layer(rows):
        return spark.createDataFrame([(key, *[n, t] * 5) for key, n, t in rows], ", ".join(
            f"{c} {'string' if c == 'hourly_route' else 'long'}" for c in columns))

    requests = spark.createDataFrame([(1, "A", "p", "d", "1"), (2, "B", "p", "d", "1"), (3, "C", "p", "d", "1"),
                                      (4, "D", "p", "d", "1")], "request_id long, carrier string, "
                                     "pickup_location string, dropoff_location string, hour string")
    got = route_report_compat(requests, layer([("A|p|d|1", 40, 51), ("B|p|d|1", 4, 1), ("D|p|d|1", 40, -51)]),
                              layer([("B|p|d|1", 200, 3)]))
    assert {r["request_id"]: r["avg_tolls"] for r in got.collect()} == {1: 1.28, 2: 0.13, 3: None, 4: -1.28}


def test_absurd_trip_times_cost_only_their_own_hour(spark):
    from ridelens.operators.analytics import fare_per_mile_by_hour
    rows = [(hour, time) for hour, times in ((5, (2**63 - 1, 1)), (6, (60, 60))) for time in times]
    trips = spark.createDataFrame(rows, "hour int, trip_time long").selectExpr(
        "'HV0003' AS hvfhs_license_num", "make_timestamp(2022, 1, 1, hour, 0, 0) AS pickup_datetime", "trip_time",
        "2D AS trip_miles", "10D AS base_passenger_fare")
    got = {r["hour_in_day"]: (r["trips"], r["fare_per_mile"], r["fare_per_minute"]) for r in fare_per_mile_by_hour(trips).collect()}
    assert got == {5: (2, 5.0, None), 6: (2, 5.0, 10.0)}
