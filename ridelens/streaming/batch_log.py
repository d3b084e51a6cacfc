"""The speed layer's own log: every attempt of a micro-batch, with the offsets it read and when it started and ended.

An attempt is noted when it starts, and again when it has ended; one that stopped
midway has no end.  Each note is a small file of its own, so nothing is ever rewritten.
"""

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import unique_name

READ = "read"
_NOTES = "run string, batch_id bigint, first_offset bigint, last_offset bigint, triggered_at timestamp, finished_at timestamp"


def observed(feed: DataFrame) -> DataFrame:
    """The feed, noting the first and last offset that each micro-batch reads."""
    return feed.observe(READ, F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"))


class BatchLog:
    """Takes notes for one run of the speed layer."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.run = spark, folder, unique_name("run")
        self.query: StreamingQuery | None = None
        self.ended: set[int] = set()

    def _note(self, kind: str, batch_id: int, **values) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.run}-{batch_id}-{kind}.json")
        out = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path)
        out.write(bytearray(json.dumps({"run": self.run, "batch_id": batch_id, **values}), "utf-8"))
        out.close()

    def started(self, batch_id: int) -> None:
        """Note a new attempt, and the end of those before it."""
        self.note_ended()
        self._note("started", batch_id, triggered_at=dt.datetime.now(dt.timezone.utc).isoformat())

    def note_ended(self) -> None:
        """Note the end of all attempts that have finished since the last call."""
        for p in self.query.recentProgress if self.query else []:
            if p["batchId"] in self.ended or "addBatch" not in p["durationMs"]:
                continue
            begun = dt.datetime.fromisoformat(p["timestamp"])
            end = begun + dt.timedelta(milliseconds=p["durationMs"]["triggerExecution"])
            offsets = p["observedMetrics"].get(READ)
            self._note("ended", p["batchId"], triggered_at=begun.isoformat(), finished_at=end.isoformat(),
                       **(offsets.asDict() if offsets else {}))
            self.ended.add(p["batchId"])


def read_batch_log(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each attempt of a micro-batch; attempts are numbered from 1 in the order they started."""
    notes = spark.read.schema(_NOTES).json(folder)
    attempts = notes.groupBy("batch_id", "run").agg(
        *[F.max(c).alias(c) for c in ("first_offset", "last_offset", "finished_at")], F.min("triggered_at").alias("triggered_at"))
    number = F.row_number().over(Window.partitionBy("batch_id").orderBy("triggered_at")).cast("bigint")
    return attempts.select("batch_id", number.alias("attempt"), "first_offset", "last_offset", "triggered_at", "finished_at")
