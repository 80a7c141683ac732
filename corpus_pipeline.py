"""Preparation of a training corpus: from raw documents to packed token sequences.

Each stage takes the documents its predecessor kept. Its result is written to
the shared work folder and read again, so a stage that is lost is repeated
alone. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficmesh.llm.disclosure import remove_personal_data
from trafficmesh.llm.ngram_join import group_near_duplicates
from trafficmesh.llm.packing import pack_documents, read_tokenizer
from trafficmesh.llm.repeated_passages import remove_repeated
from trafficmesh.llm.shuffle_files import release_shuffles
from trafficmesh.llm.toxicity import fit_toxicity, held_out, score_toxicity
from trafficmesh.operators.joins import sized_join
from trafficmesh.sources.tables import read_table, work_folder

TOXIC_FROM = 0.7
PASSAGE_BYTES = 200  # less than 50 words of running text


# Rows that a Python worker gets at a time: whole texts are far longer than Spark's default of 10,000 rows is made for.
BATCH_ROWS = "1000"


def _start_stage(spark: SparkSession) -> None:
    """Bound the memory of Python workers, and free the disk space of the stage before."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    release_shuffles(spark)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on labels that are not held out, does not call toxic."""
    _start_stage(spark)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    scored = score_toxicity(docs.withColumnRenamed("score", "_own_score"), model).where(F.col("score") < TOXIC_FROM)
    return scored.drop("score").withColumnRenamed("_own_score", "score").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles: that with the least id.

    Rows that lack an id or share it get a number of their own, made from id
    and text and less than 0. Of rows equal in both, one stays.
    """
    _start_stage(spark)
    shared = docs.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("_shared"))
    marked = sized_join(docs, shared, ["doc_id"], "left").withColumn("_shared", F.col("_shared").isNotNull() | F.col("doc_id").isNull())
    number = -1 - F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    marked = marked.withColumn("_row", F.when(F.col("_shared"), number).otherwise(F.col("doc_id").cast("long")))
    groups = group_near_duplicates(marked.select(F.col("_row").alias("doc_id"), "text"), n=5, threshold=0.8)
    others = groups.where("component_id != doc_id").select(F.col("doc_id").alias("_row"))
    kept = marked.join(others, "_row", "left_anti")
    return kept.where("not _shared").union(kept.where("_shared").dropDuplicates(["_row"])).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes that also occur elsewhere; none is dropped."""
    _start_stage(spark)
    cut = remove_repeated(docs, PASSAGE_BYTES).select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data, and words that give it away, replaced by placeholders."""
    _start_stage(spark)
    masked = remove_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1,024 tokens, one row per piece of a document."""
    _start_stage(spark)
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
