"""Ordered slices of a table, as a limit/offset endpoint serves them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import storage_root


def page(df: DataFrame, time_col: str, ties: list, page_size: int, page_number: int) -> DataFrame:
    """Rows ``page_number * page_size + 1`` to ``(page_number + 1) * page_size``
    of ``df`` by ``time_col`` (missing times last), then by ``ties``, with their
    1-based ``position``.

    Rows are counted by day first, and only the days that overlap the page are
    sorted: by range, over as many tasks as they need.
    """
    start, end = page_number * page_size, (page_number + 1) * page_size
    counted = df.groupBy(F.unix_date(F.to_date(time_col)).alias("day")).count().collect()  # one row a day
    before, days, skipped = 0, [], 0
    for day, n in sorted(counted, key=lambda r: (r["day"] is None, r["day"] or 0)):
        if before + n <= start:
            skipped += n
        elif before < end:
            days.append(day)
        before += n
    dated = [day for day in days if day is not None]
    wanted = F.col(time_col).isNull() if None in days else F.lit(False)
    if dated:
        first, after = (F.date_from_unix_date(F.lit(d)).cast("timestamp") for d in (dated[0], dated[-1] + 1))
        wanted |= (F.col(time_col) >= first) & (F.col(time_col) < after)
    return _sorted_slice(df.where(wanted), [F.asc_nulls_last(time_col), *ties], start - skipped, page_size, skipped)


def _sorted_slice(df: DataFrame, order_by: list, start: int, size: int, skipped: int) -> DataFrame:
    """``size`` rows after the first ``start`` in order, where ``skipped`` more rows come before ``df``."""
    spark: SparkSession = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{storage_root(spark)}/checkpoints")
    ranked = (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
              .select("*", F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().alias("_mid"))
              .checkpoint(eager=True))
    counts = sorted((r["_pid"], r["count"]) for r in ranked.groupBy("_pid").count().collect())
    offsets, acc = [], 0
    for pid, n in counts:
        offsets.append((pid, acc))
        acc += n
    base = spark.createDataFrame(offsets, "_pid int, _before bigint")
    # Index within a partition: monotonically_increasing_id puts the
    # partition id in the upper 31 bits.
    idx = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    place = F.col("_before") + idx
    return (ranked.join(F.broadcast(base), "_pid").where((place >= start) & (place < start + size))
            .select((place + skipped + 1).alias("position"), *df.columns))
