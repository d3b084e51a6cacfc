"""Session settings and shared storage locations for the jobs."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a dimension is joined with a shuffle instead of broadcast
# (about 10 MB for a four-string zone row; the zone lookup has a few hundred).
BROADCAST_ROW_LIMIT = 100_000


def build_session(app_name: str = "ridelens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect to run.

    UTC session time, adaptive execution with skew-join splitting (pickup
    zones and requested routes are skewed), and the RocksDB state store so the
    speed layer's per-route state can grow past executor memory.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         # Large scan splits and shuffle targets: fewer, fuller tasks on big
         # inputs; adaptive execution coalesces small shuffle partitions.
         .config("spark.sql.files.maxPartitionBytes", str(256 * 1024 * 1024))
         .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(256 * 1024 * 1024))
         .config("spark.sql.streaming.stateStore.providerClass",
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
         .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All trip times are UTC wall-clock times; hours and dates are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def storage_root(spark: SparkSession) -> str:
    """The shared folder jobs write their tables, sinks and checkpoints under.

    This is the cluster's ``spark.checkpoint.dir``, read from the session.
    Only a local session without one gets a fresh temporary folder; a cluster
    session must name a shared folder, because executors on other machines
    cannot see a local one.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridelens-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table or query name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


_SIZE_CHECKS: dict = {}
SIZE_CHECK_SECONDS = 60.0


def sized_broadcast(df: DataFrame, row_limit: int | None = None) -> DataFrame:
    """Mark a dimension for broadcast only after checking its size.

    Counting a dimension is one cheap job; a dimension above the limit is
    returned unmarked and joins by shuffle (with AQE splitting skewed keys).
    A job that joins the same dimension several times reuses a count taken
    within the last minute.
    """
    import time
    key = (id(df.sparkSession), df.semanticHash())
    hit = _SIZE_CHECKS.get(key)
    now = time.monotonic()
    if hit is None or now - hit[1] > SIZE_CHECK_SECONDS:
        hit = (df.count(), now)
        _SIZE_CHECKS[key] = hit
    limit = BROADCAST_ROW_LIMIT if row_limit is None else row_limit
    return F.broadcast(df) if hit[0] <= limit else df
