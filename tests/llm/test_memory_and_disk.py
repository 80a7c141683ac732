"""Steps give back the disk that they no longer need, and fit models in little memory."""

import gc
import os
import time
import tracemalloc
from pathlib import Path

import numpy as np

from trafficmesh.llm import toxicity
from trafficmesh.llm.shuffle_files import release_shuffles


def shuffle_files(spark) -> set[Path]:
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", "/tmp")
    return set(Path(folder).glob("**/blockmgr-*/*/shuffle_*.data"))


def test_files_of_dropped_tables_are_deleted(spark):
    before = shuffle_files(spark)
    table = spark.range(1000).repartition(3, "id")
    kept = table.checkpoint()
    written = shuffle_files(spark) - before
    assert written
    gc.collect()
    time.sleep(2)  # nothing else waits to be handed over when the table is dropped
    del table
    release_shuffles(spark)
    end = time.time() + 10
    while written & shuffle_files(spark) and time.time() < end:
        time.sleep(0.2)
    assert not written & shuffle_files(spark)
    assert kept.count() == 1000


def test_votes_are_not_copied_as_numbers():
    """Random votes, made up for the test."""
    draw = np.random.default_rng(1)
    labels = draw.random(12_000) < 0.2
    votes = draw.random((12_000, 300)) < np.where(labels[:, None], 0.05, 0.005)
    tracemalloc.start()
    toxic = toxicity.posterior_labels(votes, labels, rounds=2)
    weights, bias = toxicity.fit_linear(votes, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * votes.size
    assert ((votes @ weights + bias > 0) == labels).mean() > 0.99
