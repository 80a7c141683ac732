"""The stages one by one on odd rows: repeated rows, shared ids and rows without one. All texts are made up."""

import pytest

import corpus_pipeline
from tests.llm.conftest import running_text

SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    twin, near = running_text(21, 200), running_text(22, 200).split()
    rows = [
        (1, twin, "a", "own"),
        (1, twin, "a", "own"),
        (2, running_text(23, 80), "b", None),
        (2, running_text(24, 80), "b", None),
        (None, running_text(25, 80), "c", None),
        (None, running_text(25, 80), "c", None),
        (5, " ".join(near), "d", None),
        (6, " ".join([*near[:100], "edited", *near[101:]]), "d", None),
        (7, None, None, None),
        (8, "", None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_one_whole_copy_of_each_text_survives(spark, docs, tmp_path):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = sorted(row.text or "" for row in kept.collect())
    near = running_text(22, 200)
    assert texts == sorted(["", "", running_text(21, 200), running_text(23, 80), running_text(24, 80), running_text(25, 80), near])
    # The next stage then finds nothing that repeats.
    kept.write.parquet(str(tmp_path / "kept"))
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.read.parquet(str(tmp_path / "kept")), "")
    assert sorted(row.text or "" for row in cut.collect()) == texts


def test_toxicity_keeps_clean_rows_and_their_columns(spark, docs, tmp_path):
    toxic = "you stupid worthless idiot I hate you "
    labelled = [(i, (toxic if i % 2 else running_text(i, 5)) + running_text(100 + i, 30), "en", "own") for i in range(100, 400)]
    table = spark.createDataFrame(labelled, SCHEMA).union(docs)
    spark.createDataFrame([(i, i % 2) for i in range(100, 400)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, table, str(tmp_path))
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {row.score for row in rows} == {"own", None}
    assert sum((row.doc_id or 0) >= 100 for row in rows) == 150
    assert sum((row.doc_id or 0) < 100 for row in rows) == docs.count()


def test_personal_data_goes_from_every_row(spark):
    rows = [(1, "write to jo@example.org"), (1, "or to al@example.org please"), (None, "call +49 30 1234567"), (3, None)]
    masked = corpus_pipeline.mask_personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(masked) == 4
    assert not any("example" in (row.text or "") or "1234567" in (row.text or "") for row in masked)
