"""Road-name handling: list text from the graph file and display names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def name_list(raw: Column) -> Column:
    """Graph ``name`` attribute as ``array<string>``.

    List text such as ``['B', 'A']`` (single or double quoted elements) becomes
    its elements in stored order with repeats kept; plain text becomes a
    one-element list; null stays null.
    """
    parsed = F.from_json(raw, "array<string>", {"allowSingleQuotes": "true"})
    is_list = F.ltrim(raw).startswith("[")
    return F.when(raw.isNull(), F.lit(None)).when(is_list & parsed.isNotNull(), parsed).otherwise(F.array(raw))


def display_name(names: Column) -> Column:
    """Distinct names sorted by code point and joined with ``', '``.

    Comparison is exact (case, spaces and Unicode form all matter); an empty
    list gives ``''`` and a null list gives null.
    """
    return F.array_join(F.array_sort(F.array_distinct(names)), ", ")


def split_kpi_key(key: Column) -> Column:
    """``struct<vehicle_type, kpi_type>`` from a combined code such as ``cars_avg_speed``.

    Only the first underscore separates the parts (Spark's split limit counts parts).
    """
    parts = F.split(key, "_", 2)
    return F.struct(parts[0].alias("vehicle_type"), parts[1].alias("kpi_type"))


def plain_street_name(text: str | None) -> str | None:
    """The name without differences in writing that do not make another street; null if blank.

    Case, composed or decomposed letters, white space and the short form
    ``str.`` are such differences.
    """
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFD", text or "").casefold())
    return " ".join(folded.split()).replace("str.", "strasse") or None


@F.pandas_udf(StringType())
def street_key(texts: pd.Series) -> pd.Series:
    """``plain_street_name`` of a column; Spark has no function that composes letters."""
    return texts.map(plain_street_name)
