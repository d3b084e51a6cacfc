"""Physical plans: broadcast dimension joins, one shuffle per summary, pruned
scans, pushed-down lookups, no Python UDFs, and the shuffle-join fallback."""

import tempfile

from ridelens import session
from ridelens.operators import serving as sv
from ridelens.plans import batch
from ridelens.sources.tables import read_trips, read_zones

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_route_view_plan(spark):
    d = data_dir("sf0.01")
    view = batch.route_hourly_of(read_trips(spark, d), read_zones(spark, d))
    plan = _plan(view)
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    scan = [line for line in plan.splitlines() if "trip_records" in line][0]
    assert "shared_request_flag" not in scan and "driver_pay" not in scan


def test_shuffle_join_beyond_the_size_limit(spark, monkeypatch):
    d = data_dir("odd")
    want = sorted(map(tuple, batch.route_hourly_of(read_trips(spark, d), read_zones(spark, d)).collect()))
    monkeypatch.setattr(session, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(session, "_SIZE_CHECKS", {})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        view = batch.route_hourly_of(read_trips(spark, d), read_zones(spark, d))
        plan = _plan(view)
        assert "BroadcastHashJoin" not in plan
        assert sorted(map(tuple, view.collect())) == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_point_lookup_is_pushed_down(spark):
    d = data_dir("sf0.01")
    view = batch.route_hourly_of(read_trips(spark, d), read_zones(spark, d))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/summary"
    view.repartitionByRange("carrier", "pickup_zone", "dropoff_zone", "hour_in_day").write.parquet(path)
    stored = spark.read.parquet(path)
    row = stored.first()
    hit = sv.lookup_route(stored, row["carrier"], row["pickup_zone"], row["dropoff_zone"], str(row["hour_in_day"]))
    plan = _formatted(hit)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    for col in ("carrier", "pickup_zone", "dropoff_zone", "hour_in_day"):
        assert f"EqualTo({col}," in pushed
    assert hit.count() == 1
    assert sv.lookup_route(stored, row["carrier"], row["pickup_zone"], row["dropoff_zone"], "08").count() == 0
