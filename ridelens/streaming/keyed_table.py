"""A summary table kept current by a streaming aggregation, exactly once.

Each micro-batch of an update-mode aggregation carries the new absolute
totals of the keys it touched.  ``write_batch`` stores them in the folder of
that batch id, replacing it, so a micro-batch replayed after a failure writes
the same folder again and changes nothing.  ``read`` takes the newest row per
key (by batch id).  ``compact`` folds everything up to a batch into one base
version sorted by key, so readers scan one sorted base plus recent updates.

Only completed micro-batches are visible: a folder counts once its write job
has succeeded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sinks.tables import folders, note_created, purge_created


#: Updates are kept in folders of so many micro-batches, so that readers list only the newest ones.
SEGMENT_BATCHES = 100


def _numbered(spark: SparkSession, path: str, prefix: str, finished: bool = True) -> list[int]:
    """Numbers N of the sub-folders ``<prefix>N`` under ``path``."""
    names = folders(spark, path, finished)
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


class KeyedSummaryTable:
    """Latest row per key, maintained from update-mode micro-batches."""

    def __init__(self, root: str, keys, schema: StructType, compact_every: int = 100,
                 files_per_batch: int = 8):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every
        self.files_per_batch = files_per_batch

    @property
    def updates_path(self) -> str:
        return f"{self.root}/updates"

    @property
    def base_path(self) -> str:
        return f"{self.root}/base"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's updated rows; idempotent per batch id.

        Every ``compact_every`` batches the table is compacted, so readers
        never scan more than that many micro-batch folders past the base.
        """
        # A micro-batch carries only the routes it touched: gather them into
        # a few files instead of one per state partition.
        (batch.select(*self.schema.fieldNames()).repartition(self.files_per_batch, *self.keys)
         .write.mode("overwrite").parquet(self._batch_path(batch_id)))
        note_created(self._batch_path(batch_id))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession)

    def _latest_base(self, spark: SparkSession) -> int | None:
        done = _numbered(spark, self.base_path, "upto=")
        return done[-1] if done else None

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.updates_path}/segment={batch_id // SEGMENT_BATCHES}/batch_id={batch_id}"

    def _completed(self, spark: SparkSession, after: int | None) -> list[int]:
        """Completed micro-batches past ``after``."""
        least = -1 if after is None else after
        segments = [n for n in _numbered(spark, self.updates_path, "segment=", finished=False)
                    if n >= least // SEGMENT_BATCHES]
        return [n for k in segments for n in _numbered(spark, f"{self.updates_path}/segment={k}", "batch_id=")
                if n > least]

    def updates(self, spark: SparkSession, after: int | None = None) -> DataFrame:
        """Every row stored by completed micro-batches past ``after``, with its ``batch_id``."""
        schema = StructType(list(self.schema.fields) + [StructField("batch_id", LongType())])
        done = self._completed(spark, after)
        if not done:
            return spark.createDataFrame([], schema)
        read = spark.read.schema(schema).option("basePath", self.updates_path)
        return read.parquet(*[self._batch_path(n) for n in done]).select(*schema.fieldNames())

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: newest row per key.  Right after a compaction
        this is the sorted base itself, read without a shuffle."""
        base_n = self._latest_base(spark)
        if base_n is None:
            return self._newest(self.updates(spark))
        base = spark.read.schema(self.schema).parquet(f"{self.base_path}/upto={base_n}")
        if not self._completed(spark, base_n):
            return base
        return self._newest(base.withColumn("batch_id", F.lit(base_n).cast("bigint"))
                            .unionByName(self.updates(spark, base_n)))

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> DataFrame:
        """Write everything up to the newest batch as one base sorted by key."""
        done = self._completed(spark, self._latest_base(spark))
        if done:
            current = self.read(spark).select(*self.schema.fieldNames())
            (current.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
             .write.mode("overwrite").parquet(f"{self.base_path}/upto={done[-1]}"))
            note_created(f"{self.base_path}/upto={done[-1]}")
        return self.read(spark)

    def purge(self, spark: SparkSession) -> None:
        """Delete the micro-batches and bases that this process has written."""
        purge_created(spark, self.root)
