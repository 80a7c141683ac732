"""Quality rules whose cutoffs bound the share of good documents they reject.

Each rule measures one thing that is high in bad text. Labelled documents say,
for every language and every cutoff on a fixed grid, how many good documents
the rule would reject. An exact binomial test decides whether that proves a
false-rejection rate below the limit; the level of the test is divided by the
number of tests, so all statements hold together. Of the proven cutoffs the
most useful one is applied. A language with too few labels gets no cutoff.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficmesh.operators.joins import sized_join
from trafficmesh.sources.tables import checkpoint_root, read_table

WORD_BREAK = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Rates that grow as text gets worse; every rule has the same grid of cutoffs.
RULES = {
    "symbol_rate": "try_divide(n_symbols, word_chars)",
    "capital_rate": "try_divide(n_capitals, word_chars)",
    "exclamation_rate": "try_divide(n_exclamations, word_chars)",
    "repeated_line_rate": "try_divide(n_dup_lines, n_lines)",
    "repeated_word_rate": "try_divide(n_repeat_words, n_words)",
}
GRID = [round(0.01 * 1.4**i, 4) for i in range(13)]


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Counts per document: words, characters, symbols, repeated lines and repeated 8-word windows.

    A null text counts as empty; a null stratum is a stratum of its own. Only
    the identifier, the stratum and the counts are returned.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
        F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
    ).select(
        "doc_id",
        "stratum",
        F.array_remove(F.split(text, WORD_BREAK), "").alias("_words"),
        lines.alias("_lines"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        _count_of(text, capitals).alias("n_capitals"),
        _count_of(text, "!").alias("n_exclamations"),
    )
    windows = F.transform(
        F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))
    )
    hashed = counted.select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") >= WINDOW, windows).alias("_windows"),
    ).drop("_words", "_lines")
    # Windows in order of their hash: equal ones stand side by side.
    in_order = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    ordered = hashed.withColumn(
        "_order", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), in_order)
    ).drop("_windows")
    repeated = F.filter(
        "_order",
        lambda w, i: (w["h"] == F.get("_order", i - 1)["h"]) | (w["h"] == F.get("_order", i + 1)["h"]),
    )
    found = ordered.withColumn("_at", F.array_sort(F.transform(repeated, lambda w: w["at"]))).drop("_order")
    # Each repeated window adds the words up to the next one; least() skips the missing last neighbour.
    covered = F.aggregate(
        F.zip_with("_at", F.slice("_at", 2, F.greatest(F.size("_at"), F.lit(1))), lambda a, b: F.least(b - a, F.lit(WINDOW))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_at")


def _ln_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series at n + 8, exact to about 12 digits."""
    x = n + F.lit(8.0)
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    steps = F.lit(0.0)
    for i in range(1, 9):
        steps = steps + F.log(n + F.lit(float(i)))
    return series - steps


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate), summed downwards from k.

    At or above the mean the tail is no proof of anything and 1.0 is returned.
    Terms further than some 60 standard deviations below k add nothing.
    """
    odds = (1 - rate) / rate
    top = F.exp(
        _ln_factorial(n) - _ln_factorial(k) - _ln_factorial(n - k) + k * math.log(rate) + (n - k) * math.log(1 - rate)
    )
    steps = F.least(k, F.ceil(60 * F.sqrt(n * rate) + 60)).cast("int")
    tail = F.aggregate(
        F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>")),
        F.struct(top.alias("term"), top.alias("total")),
        lambda acc, j: F.struct(
            (acc["term"] * (k - j + 1) / (n - k + j) * odds).alias("term"),
            (acc["total"] + acc["term"] * (k - j + 1) / (n - k + j) * odds).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    return F.when(k >= n * rate, F.lit(1.0)).otherwise(tail)


def select_cutoffs(
    measures: DataFrame, labels: DataFrame, limit: float = 0.05, level: float = 0.05, good_weight: float = 10.0
) -> DataFrame:
    """One row per stratum with the cutoff of each rule (null: the rule is off there).

    ``limit`` is the share of good documents that all rules together may
    reject, ``level`` the chance that any of the statements is wrong.
    ``good_weight`` says how many bad documents a rule must catch for each
    good one it rejects. ``labels`` has ``doc_id`` and ``quality`` (1: good);
    other values are ignored.
    """
    rates = F.array(*[F.struct(F.lit(name).alias("rule"), F.coalesce(F.expr(rate), F.lit(0.0)).alias("rate")) for name, rate in RULES.items()])
    labelled = (
        measures.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
        .select("stratum", "quality", F.inline(rates))
        .select("stratum", "quality", "rule", F.size(F.filter(F.array(*map(F.lit, GRID)), lambda c: c < F.col("rate"))).alias("above"))
        .groupBy("stratum", "rule", "above")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    # From here on there are at most (strata x rules x cutoffs) rows.
    whole = Window.partitionBy("stratum", "rule")
    grid = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(c).alias("cutoff")) for i, c in enumerate(GRID)])
    tests = (
        labelled.withColumn("n", F.sum("good").over(whole))
        .select("*", F.inline(grid))
        .groupBy("stratum", "rule", "cutoff", "n")
        .agg(
            F.sum(F.when(F.col("above") >= F.col("step"), F.col("good")).otherwise(0)).alias("k"),
            F.sum(F.when(F.col("above") >= F.col("step"), F.col("bad")).otherwise(0)).alias("caught"),
        )
        .withColumn("n_tests", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
    )
    gain = F.col("caught") - good_weight * F.col("k")
    proven = tests.where(
        (gain > 0) & (binomial_tail(F.col("k"), F.col("n"), limit / len(RULES)) <= level / F.col("n_tests"))
    )
    best = proven.groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct(gain, F.col("cutoff"))).alias("cutoff"))
    return best.groupBy("stratum").agg(
        *[F.max(F.when(F.col("rule") == name, F.col("cutoff"))).alias(f"{name}_cutoff") for name in RULES]
    )


def apply_rules(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short, or mostly repetition) and ``kept``."""
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rejected = F.lit(False)
    for name, rate in RULES.items():
        rejected = rejected | F.coalesce(F.expr(rate) > F.col(f"{name}_cutoff"), F.lit(False))
    return sized_join(measures, cutoffs, ["stratum"], "left").withColumns(
        {"base_failed": base, "kept": ~base & ~rejected}
    )


def filter_by_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document in ``documents``, with cutoffs proven on ``labels``."""
    checkpoint_root(spark)
    measures = measure(read_table(spark, root, "documents")).checkpoint()
    judged = apply_rules(measures, select_cutoffs(measures, read_table(spark, root, "labels")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
