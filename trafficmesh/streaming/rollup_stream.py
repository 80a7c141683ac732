"""Streaming hourly rollup of 5-minute intervals with late data.

Intervals may arrive days after their hour, so an hour's row must be
revised when more intervals come in. Each micro-batch is appended to an
interval log (a new folder per attempt; a replayed batch only adds exact
copies, which the rollup counts once). The detector hours that the batch touched
are rolled up anew and appended as newer versions; readers take the newest
version of each hour, which reflects every interval received so far.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficmesh.operators.joins import fits_broadcast
from trafficmesh.operators.rollups import hourly_rollup
from trafficmesh.schemas import HOURLY_ROLLUP, INTERVAL_READINGS
from trafficmesh.sources.files import path_exists
from trafficmesh.sources.tables import work_folder
from trafficmesh.streaming import table_stream

_LOG_SCHEMA = T.StructType(
    list(INTERVAL_READINGS.fields) + [T.StructField("epoch", T.StringType()), T.StructField("tag", T.DateType())]
)


def _process(spark: SparkSession, out: str, per_hour: int, min_share: float):
    def run(batch: DataFrame, epoch: int) -> None:
        (
            batch.withColumn("tag", F.to_date("interval_start"))
            .write.mode("errorifexists")
            .partitionBy("tag")
            .parquet(f"{out}/intervals/epoch={epoch}.{uuid.uuid4().hex}")
        )
        hour = F.date_trunc("hour", "interval_start")
        touched = batch.select("detid_15", hour.alias("_hour")).distinct()
        # The days one micro-batch touches: a short list of dates, to read no others of the log.
        days = [r[0] for r in touched.select(F.to_date("_hour")).distinct().collect() if r[0] is not None]
        log = spark.read.schema(_LOG_SCHEMA).option("basePath", f"{out}/intervals").parquet(f"{out}/intervals")
        whole = log.where(F.col("tag").isin(days)).withColumn("_hour", hour)
        touched = F.broadcast(touched) if fits_broadcast(touched) else touched
        hours = whole.join(touched, ["detid_15", "_hour"], "left_semi").select(*[f.name for f in INTERVAL_READINGS.fields])
        revised = hourly_rollup(hours, per_hour, min_share).withColumn("epoch", F.lit(epoch).cast("bigint"))
        revised.write.mode("append").partitionBy("tag").parquet(f"{out}/hourly")

    return run


def _read_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every detector hour; empty if no interval has come in yet, so that the folder is missing."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], HOURLY_ROLLUP)
    names = [f.name for f in HOURLY_ROLLUP.fields]
    versions = spark.read.schema(T.StructType([*HOURLY_ROLLUP.fields, T.StructField("epoch", T.LongType())])).parquet(folder)
    values = [name for name in names if name not in ("detid_15", "tag", "hour")]
    newest = versions.groupBy("detid_15", "tag", "hour").agg(F.max_by(F.struct(*values), "epoch").alias("newest"))
    return newest.select("detid_15", "tag", "hour", "newest.*").select(*names)


def stream_hourly_rollup(
    spark: SparkSession, root: str, out: str | None = None, per_hour: int = 12, min_share: float = 0.75
) -> DataFrame:
    """Run the streaming rollup over ``interval_readings`` until caught up; return the hourly table."""
    out = out or work_folder(spark, "hourly_rollup_stream")
    stream = table_stream(spark, root, "interval_readings", INTERVAL_READINGS)
    query = (
        stream.writeStream.foreachBatch(_process(spark, out, per_hour, min_share))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _read_hourly(spark, f"{out}/hourly")
