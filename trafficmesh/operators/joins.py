"""Join strategies for a large fact table against a dimension of unknown size.

A dimension is broadcast only after a bounded count proves it small. Beyond
that bound the join shuffles on the key; keys that carry a large share of
the fact rows (a detector that re-sends, one busy location) are salted so
that no single task receives them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have to be broadcast (about 100 bytes each: some 100 MB at most).
BROADCAST_MAX_ROWS = 1_000_000
# A fact key with more rows than this is split over SALT_BUCKETS tasks.
HOT_KEY_MIN_ROWS = 5_000_000
SALT_BUCKETS = 32


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_join(
    fact: DataFrame,
    dim: DataFrame,
    on: list[str],
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    hot_key_min_rows: int = HOT_KEY_MIN_ROWS,
    salt_buckets: int = SALT_BUCKETS,
    salt_hot_keys: bool = True,
) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on columns ``on`` (same names on both sides).

    ``how`` is ``inner`` or ``left`` (fact side kept). A dimension within
    ``max_broadcast_rows`` is broadcast, so the fact table is not shuffled.
    Otherwise fact keys with at least ``hot_key_min_rows`` rows are found with
    one partial aggregation, and only those keys are salted: their fact rows
    spread over ``salt_buckets`` buckets by a hash of the whole row
    (deterministic, so a recomputed task produces the same rows) and their
    dimension rows are copied into every bucket. A streaming fact table
    cannot be pre-aggregated, so there ``salt_hot_keys=False`` leaves skew
    to adaptive execution.
    """
    if fits_broadcast(dim, max_broadcast_rows):
        return fact.join(F.broadcast(dim), on, how)
    if not salt_hot_keys or fact.isStreaming:
        return fact.join(dim, on, how)
    hot = (
        fact.groupBy(*on)
        .count()
        .where(F.col("count") >= hot_key_min_rows)
        .select(*on, F.lit(True).alias("_hot"))
    )
    # At most (fact rows / hot_key_min_rows) hot keys exist, so this side is bounded.
    fact_s = fact.join(F.broadcast(hot), on, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*fact.columns), F.lit(salt_buckets))).otherwise(F.lit(0)),
    )
    dim_s = dim.join(F.broadcast(hot), on, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
        ),
    )
    return fact_s.drop("_hot").join(dim_s.drop("_hot"), [*on, "_salt"], how).drop("_salt")
