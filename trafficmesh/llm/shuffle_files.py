"""Disk space of finished shuffles."""

from __future__ import annotations

import gc
import time

from pyspark.sql import SparkSession

HANDOVER_SECONDS = 1.5


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the files of shuffles that no table needs any more.

    Spark deletes them once the driver has collected the tables that they
    belong to, which may take until long after the next step has filled the disk.
    Two things would keep the last step's tables until the next call: Spark holds
    the query that ended last, so one over a single row follows it; and Python
    reports the tables it has dropped once a second, so that time has to pass.
    """
    spark.range(1).count()
    gc.collect()
    time.sleep(HANDOVER_SECONDS)
    spark.sparkContext._jvm.System.gc()
