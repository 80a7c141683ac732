"""Spark settings the jobs are designed around.

Adaptive execution coalesces small shuffle partitions, splits skewed ones in
joins and honours the ``rebalance`` hints placed before partitioned writes.
The advisory partition size bounds task memory whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Settings read when the Spark context starts (pass them to the session builder):
# checkpoint files of finished jobs are removed once their data is no longer referenced.
STARTUP = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def builder_with_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add the start-up and runtime settings to a session builder."""
    for key, value in {**STARTUP, **RECOMMENDED}.items():
        builder = builder.config(key, value)
    return builder


def apply_recommended(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Set the recommended runtime settings on ``spark``.

    ``shuffle_partitions`` is the initial shuffle width: about the input size
    divided by the advisory partition size (adaptive execution then merges
    partitions that turn out small). Hour labels never depend on the session
    time zone; UTC only keeps delivery times readable.
    """
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(int(shuffle_partitions)))
    return spark
