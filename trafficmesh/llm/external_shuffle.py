"""Random order for a corpus larger than memory, written as shards.

First pass: a seeded hash of the id scatters the records over shards and,
within a shard, over buckets small enough for one task's memory. Second pass:
each bucket is put in random order by a Fisher-Yates shuffle and written.
Every order of the records is equally likely, and a lost task repeats its
bucket exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficmesh.sources.tables import read_table, work_folder

BUCKET_BYTES = 16 << 20


def shard_of(key: list[Column], shards: int, seed: int) -> Column:
    """The shard whose seeded hash of the key is greatest.

    One more shard takes over the records for which its own hash is greatest
    and leaves all others where they are.
    """
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda j: F.struct(F.xxhash64(F.lit(seed), *key, j).alias("draw"), j.alias("shard")),
    )
    return F.array_max(draws)["shard"]


def write_shuffled_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 7, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write all records of ``docs`` to ``path`` in random order and return the written table.

    Adds ``shard`` and ``slot``, the place in the shard, gapless from 0. The
    shard follows from ``doc_id`` and the number of shards alone; rows without
    an id are placed by their text. Columns of ``docs`` named ``shard`` or
    ``slot`` are replaced. ``path`` must not exist.
    """
    docs = docs.drop("shard", "slot")
    key = [F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.crc32("text"))]
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes / shards))
    placed = {
        "shard": shard_of(key, shards, seed),
        "_bucket": F.pmod(F.xxhash64(F.lit(seed + 1), *key), F.lit(buckets)).cast("int"),
    }
    # One row per bucket: where it starts in its shard.
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        docs.withColumns(placed)
        .groupBy("shard", "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    record = F.struct(F.xxhash64(F.lit(seed + 2), *key).alias("_draw"), *[F.col(f"`{c}`") for c in docs.columns])
    shuffled = (
        docs.withColumns(placed)
        .repartition(shards * buckets, "shard", "_bucket")
        .groupBy("shard", "_bucket")
        .agg(F.shuffle(F.array_sort(F.collect_list(record)), seed).alias("_records"))
        .join(starts, ["shard", "_bucket"])
        .select("shard", "_start", F.posexplode("_records").alias("_place", "_record"))
        .select("_record.*", "shard", (F.col("_start") + F.col("_place")).alias("slot"))
        .drop("_draw")
    )
    shuffled.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def shard_documents(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Write all ``documents`` to 40 shuffled shards and report where each one lies."""
    seed = 7
    written = write_shuffled_shards(
        read_table(spark, root, "documents").select("doc_id", "text"), work_folder(spark, "shards"), shards, seed
    )
    key = [F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.crc32("text"))]
    return written.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        shard_of(key, shards + 1, seed).cast("int").alias("grown_shard"),
    )
