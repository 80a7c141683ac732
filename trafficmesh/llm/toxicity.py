"""Toxicity scores from weak supervision.

Voters are letter sequences that labelled toxic texts use far more often than
others, and one voter that objects when none of them occurs. A generative
label model estimates how often each voter speaks in toxic and in clean texts,
and gives voters that repeat each other a common voice. Its posterior labels
train a linear classifier, which scores every text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from trafficmesh.sources.tables import read_table

SAMPLE_ROWS = 12_000  # labelled texts that voters and classifier are fitted on, about
MAX_VOTERS = 1024
ROWS_AT_A_TIME = 1000  # votes that are held as numbers, not as bits, while a model is fitted
SEQUENCE_LENGTHS = (4, 5, 6)
START_LENGTHS = (3, 4, 5, 6, 7, 8)
CHANCE = math.log(1e6)  # evidence that the best of about a million random sequences reaches
LABEL_ODDS = math.log(49)  # labels are taken to be right in 49 of 50 cases
BETWEEN_WORDS = re.compile(r"\W+")


@dataclass
class ToxicityModel:
    """Letter sequences with their weights; ``bias`` is the score of a text with none of them, in log-odds."""

    terms: list[str]
    weights: np.ndarray
    bias: float


def spoken(text: str) -> str:
    """The lower-cased words of a text, each with one space before it."""
    return " " + BETWEEN_WORDS.sub(" ", text.lower())


def letter_sequences(text: str) -> set[str]:
    """All runs of four to six letters inside words, and the first three to eight letters of words after a space."""
    words = set(spoken(text).split())
    inside = {w[i : i + n] for w in words for n in SEQUENCE_LENGTHS for i in range(len(w) - n + 1)}
    return inside | {" " + w[:n] for w in words for n in START_LENGTHS if len(w) >= n}


def terms_of(text: str, automaton) -> list[int]:
    """Numbers of the terms that occur in a text."""
    return sorted({number for _, number in automaton.iter(spoken(text))})


def _automaton(terms: list[str]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(term, number)
    automaton.make_automaton()
    return automaton


def _count_sequences(texts: DataFrame, among: set[str] | None = None) -> DataFrame:
    """How many texts use each letter sequence (of ``among``, if given)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = letter_sequences(text or "")
                counts.update(found if among is None else found & among)
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array(list(counts.values()))], ["term", "n"])

    return texts.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def evidence(in_toxic: int, in_clean: int, n_toxic: int, n_clean: int) -> float:
    """How much likelier a term's texts are when they fall by its own share of toxic ones than by the common one (log)."""
    n, share = in_toxic + in_clean, n_toxic / (n_toxic + n_clean)
    toxic = in_toxic * math.log(in_toxic / n / share)
    return toxic + (in_clean * math.log(in_clean / n / (1 - share)) if in_clean else 0.0)


def choose_terms(sample: DataFrame, n_toxic: int, n_clean: int, lift: float = 8.0) -> list[str]:
    """The letter sequences that tell toxic texts best, at most ``MAX_VOTERS``.

    They occur in one of 200 toxic texts at least (and in three), there
    ``lift`` times as often as in clean ones, and too often for chance, given
    how many sequences were looked at.
    """
    common = _count_sequences(sample.where("toxic = 1")).where(F.col("n") >= max(3, n_toxic / 200))
    # At most 200 times as many rows as one text has sequences.
    in_toxic = dict(common.collect())
    in_clean = dict(_count_sequences(sample.where("toxic = 0"), set(in_toxic)).collect())
    rates = {t: (n / n_toxic, (in_clean.get(t, 0) + 0.5) / (n_clean + 1)) for t, n in in_toxic.items()}
    telling = [
        t for t, (toxic, clean) in rates.items()
        if toxic > lift * clean and evidence(in_toxic[t], in_clean.get(t, 0), n_toxic, n_clean) > CHANCE
    ]
    return sorted(telling, key=lambda t: (rates[t][1] - rates[t][0], t))[:MAX_VOTERS]


def _parts(rows: int) -> list[slice]:
    return [slice(i, i + ROWS_AT_A_TIME) for i in range(0, rows, ROWS_AT_A_TIME)]


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from a generative model of the votes.

    Each voter has a rate of speaking for either class; both start from the
    labels and are re-estimated from the posteriors, in which a given label
    counts as one more vote that may be wrong. Voters whose votes go together
    within a class share one vote between them.
    """
    votes = np.column_stack([votes, ~votes.any(axis=1)])
    toxic = np.clip(labels.astype(np.float64), 0.05, 0.95)
    weight, parts = None, _parts(len(votes))
    for _ in range(rounds):
        share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
        speaks = [(sum(votes[p].T @ c[p] for p in parts) + 0.1) / (c.sum() + 0.2) for c in (toxic, 1 - toxic)]
        if weight is None:
            rest = votes.astype(np.float32)
            for p in parts:
                rest[p] -= np.where(toxic[p, None] > 0.5, speaks[0], speaks[1]).astype(np.float32)
            covariance = rest.T @ rest
            del rest
            spread = np.sqrt(np.diag(covariance)) + 1e-6
            weight = 1 / np.maximum(1, (np.clip(covariance / np.outer(spread, spread), 0, 1) ** 2).sum(axis=1))
        odds = np.log(share / (1 - share)) + np.where(labels, LABEL_ODDS, -LABEL_ODDS)
        spoke, silent = weight * np.log(speaks[0] / speaks[1]), weight * np.log((1 - speaks[0]) / (1 - speaks[1]))
        for p in parts:
            odds[p] += votes[p] @ spoke + ~votes[p] @ silent
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_linear(votes: np.ndarray, toxic: np.ndarray, ridge: float = 0.02, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on probabilities, by Newton's method."""
    penalty = np.full(votes.shape[1] + 1, ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(len(penalty))
    for _ in range(rounds):
        slope, curve = penalty * weights, np.diag(penalty)
        for p in _parts(len(votes)):
            inputs = np.column_stack([votes[p], np.ones(len(votes[p]))])
            score = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope += inputs.T @ (score - toxic[p])
            curve += (inputs * (score * (1 - score) + 1e-6)[:, None]).T @ inputs
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    Of more than ``sample_rows`` labelled texts about that many are taken, by
    a hash of the id. Without any toxic or any clean text, every score is the
    share of toxic labels.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    share = min(1.0, sample_rows / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").persist()
    counts = dict(sample.groupBy("toxic").count().collect())
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    if not n_toxic or not n_clean:
        sample.unpersist()
        return ToxicityModel([], np.zeros(0), 5.0 if n_toxic else -5.0)
    terms = choose_terms(sample, n_toxic, n_clean)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(terms)
        for batch in batches:
            found = [terms_of(text or "", automaton) if terms else [] for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["terms", "toxic"])

    rows = sample.select("text", F.col("toxic").cast("int")).mapInArrow(vote, "terms array<int>, toxic int").collect()
    sample.unpersist()
    votes = np.zeros((len(rows), len(terms)), bool)
    for i, row in enumerate(rows):
        votes[i, row["terms"]] = True
    toxic = posterior_labels(votes, np.array([row["toxic"] for row in rows]))
    return ToxicityModel(terms, *fit_linear(votes, toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to ``docs``, replacing a column of that name.

    Whole texts are searched. A null or empty text uses no term.
    """
    docs = docs.drop("score")
    place = docs.columns.index("text")
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(model.terms)
        for batch in batches:
            odds = [
                model.bias + (model.weights[terms_of(text, automaton)].sum() if text and model.terms else 0.0)
                for text in batch.column(place).to_pylist()
            ]
            scores = 1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], schema.names)

    return docs.mapInArrow(score, schema)


def held_out():
    """Rows whose labels are kept back to measure the scores: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the ``labels`` that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out()))
    # The text is all that a score depends on.
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
