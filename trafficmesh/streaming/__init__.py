"""Structured Streaming jobs over arriving deliveries.

Each job reads its input table folder as a file stream, runs with
``trigger(availableNow=True)`` and a checkpoint, and writes through an
exactly-once file sink or an idempotent ``foreachBatch``: a restart after a
stop resumes from the checkpoint without losing or repeating rows.
"""

from pyspark.sql import DataFrame, SparkSession

from trafficmesh.sources.files import is_directory
from trafficmesh.sources.tables import table_path


def table_stream(spark: SparkSession, root: str, name: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``root``, oldest file first.

    The table may be a single ``<name>.parquet`` file or a folder of that
    name holding part files (for example a landing folder with one file per
    delivery, read one delivery per micro-batch when ``files_per_trigger``
    is 1).
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(root, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", table_path("", name).lstrip("/")).parquet(root)
