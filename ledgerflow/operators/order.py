"""Ordering: a numbered listing in a total order, and top-n previews.

A global ``row_number()`` window would pull every row into one task.  Instead
the rows are range-partitioned and sorted by the order columns (Spark samples
the key distribution, so a hot holder is split over several partitions), the
sorted table is checkpointed so that both passes below see the same
partitions, each partition's row count is collected (one small row per
partition: a bound set by the partition count, not the data, so that side
is broadcast), and each row's
position is its partition's offset plus its index inside the partition, from
``monotonically_increasing_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import ensure_checkpoint_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "pos") -> DataFrame:
    """All rows of ``df`` in the given order, with ``name`` numbering them
    from 1.  Rows tied on every order column get consecutive numbers in an
    unspecified order."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*_order(order)).withColumn("_pid", F.spark_partition_id()) \
                .withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    sizes = ordered.groupBy("_pid").count().collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["count"]
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT)
    return (ordered.join(F.broadcast(offset_df), "_pid")
                   .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
                   .drop("_pid", "_mid", "_offset"))


def top_rows(df: DataFrame, order: Sequence[str | Column], n: int = 5, name: str = "pos") -> DataFrame:
    """The first ``n`` rows in the given order, numbered from 1.  Spark plans
    this as a per-partition top-n followed by a merge of n rows per task."""
    head = df.orderBy(*_order(order)).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*_order(order))).cast("bigint"))
