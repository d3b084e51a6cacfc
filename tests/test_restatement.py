"""A month delivered again replaces the old one, and nothing else."""

import os
import tempfile

import pytest

from ridelens.plans import restatement
from ridelens.sources.tables import read_trips, read_zones

from .conftest import data_dir


def test_other_months_are_not_read_and_a_second_run_changes_nothing(spark):
    d, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    trips, zones = read_trips(spark, d), read_zones(spark, d)
    restatement.store_by_month(trips, zones, root)
    before = sorted(map(str, restatement.stored_view(spark, root).collect()))
    assert restatement.stored_trips(spark, root).exceptAll(trips).count() == 0
    assert restatement.stored_trips(spark, root).count() == trips.count()

    # Spoil the files of another month: a restatement that read them would fail.
    first = next(p for p in os.listdir(root) if p.startswith("delivery"))
    spoilt = [os.path.join(path, f) for path, _, files in os.walk(os.path.join(root, first)) if path.endswith("month=2022-07")
              for f in files if f.endswith(".parquet")]
    contents = {path: open(path, "rb").read() for path in spoilt}
    for path in spoilt:
        with open(path, "wb") as file:
            file.write(b"not a table")
    march = trips.where("pickup_datetime >= '2022-03-01' AND pickup_datetime < '2022-04-01'")
    for _ in range(2):
        restatement.restate(trips.limit(0).union(march), zones, root, "2022-03")
    for path, content in contents.items():
        with open(path, "wb") as file:
            file.write(content)
        os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    assert sorted(map(str, restatement.stored_view(spark, root).collect())) == before

    restatement.restate(trips.limit(0), zones, root, "2022-03")
    assert restatement.stored_trips(spark, root).count() == trips.count() - march.count()
