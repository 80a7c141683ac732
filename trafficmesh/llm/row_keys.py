"""Numbers that tell rows apart where ids are missing or shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficmesh.sources.tables import checkpoint_root


def with_row_key(docs: DataFrame, name: str = "_row") -> DataFrame:
    """Add ``name``, a different long for every row.

    It is ``doc_id`` where every row has one of its own. Otherwise all rows are
    numbered anew and written, so that a repeated task finds the same numbers.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(name, F.col("doc_id").cast("long"))
    checkpoint_root(docs.sparkSession)
    return docs.withColumn(name, F.monotonically_increasing_id()).checkpoint()
