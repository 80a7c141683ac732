"""Dense, ordered row numbers without funnelling a table through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_ordered_index(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... following a total order on ``order_cols``.

    The table is range-partitioned and sorted (one shuffle), then checkpointed
    so partition boundaries cannot move when a task is recomputed. Each row's
    place inside its partition comes from ``monotonically_increasing_id``; the
    per-partition counts (one row per partition) give cumulative offsets that
    are broadcast back. ``order_cols`` must identify rows uniquely for the
    numbering to be deterministic.
    """
    ordered = df.orderBy(*order_cols).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    positioned = ordered.withColumn("_mid", mid).select(
        "*",
        F.shiftright(F.col("_mid"), 33).alias("_part"),
    )
    positioned = positioned.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so a global window over it is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_mid", "_part", "_local", "_offset")
    )
