"""Detector master data delivered as Excel workbooks (``.xlsx``), one sheet chosen by name.

A workbook is a zip of XML parts. Every file is read as one binary row and
unpacked on an executor with the standard library (``zipfile`` and
``xml.etree``) into rows of text bound to the header's names; shared strings,
inline strings, numbers and skipped cells are handled there. Spark then casts
them by name, so files with different column orders or extra columns mix.
"""

from __future__ import annotations

import sys
import zipfile
from collections.abc import Iterator
from io import BytesIO
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficmesh.schemas import DETECTOR_SITES

# Executors need not have this package installed: the helper travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_SHEET = "Stammdaten_TEU_20220720"
# Header spellings of the coordinate columns in the publisher's workbook.
HEADER_ALIASES = {"LÄNGE (WGS84)": "LAENGE_WGS84", "BREITE (WGS84)": "BREITE_WGS84"}

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def workbook_cells(content: bytes, sheet: str) -> list[tuple[int, int, str]]:
    """``(row, column, text)`` of every non-empty cell of ``sheet`` (1-based positions)."""
    with zipfile.ZipFile(BytesIO(content)) as zf:
        names = set(zf.namelist())
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        rel_id = None
        for s in book.iter(f"{_MAIN}sheet"):
            if s.get("name") == sheet:
                rel_id = s.get(f"{_REL}id")
        if rel_id is None:
            return []
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rel_id)
        target = target.lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in names:
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{_MAIN}si")]
        out = []
        ws = ElementTree.fromstring(zf.read(part))
        for r_pos, row in enumerate(ws.iter(f"{_MAIN}row"), start=1):
            r = int(row.get("r") or r_pos)
            for c_pos, cell in enumerate(row.iter(f"{_MAIN}c"), start=1):
                ref = cell.get("r")
                c = _column_index(ref) if ref else c_pos
                kind = cell.get("t")
                v = cell.find(f"{_MAIN}v")
                if kind == "s" and v is not None:
                    text = shared[int(v.text)]
                elif kind == "inlineStr":
                    text = _text(cell)
                elif v is not None:
                    text = v.text
                else:
                    continue
                if text is not None and text != "":
                    out.append((r, c, text))
        return out


def sheet_rows(cells: list[tuple[int, int, str]], wanted: list[str]) -> list[list[str | None]]:
    """The texts of the ``wanted`` columns in every row below the header, found by the header's names."""
    names, rows = {}, {}
    for row, column, text in cells:
        if row == 1:
            name = HEADER_ALIASES.get(text.strip(), text.strip())
            if name in wanted and name not in names.values():
                names[column] = name
        elif column in names:
            rows.setdefault(row, {})[names[column]] = text
    return [[row.get(name) for name in wanted] for row in rows.values()]


def _read_workbooks(sheet: str, wanted: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for content in pdf["content"]:
                yield pd.DataFrame(sheet_rows(workbook_cells(bytes(content), sheet), wanted), columns=wanted, dtype=object)

    return run


def _typed(name: str, dtype: str):
    text = F.trim(F.col(f"`{name}`"))
    if dtype == "bigint":
        return F.when(text.rlike(r"^-?[0-9]+$"), text.cast("bigint")).otherwise(
            F.expr(f"try_cast(try_cast(trim(`{name}`) AS double) AS bigint)")
        )
    if dtype == "double":
        return F.expr(f"try_cast(trim(`{name}`) AS double)")
    if dtype == "date":
        serial = F.expr(f"try_cast(trim(`{name}`) AS double)")
        # Excel stores dates as day counts from 1899-12-30.
        return F.when(serial.isNotNull(), F.date_add(F.lit("1899-12-30").cast("date"), F.floor(serial).cast("int"))).otherwise(
            F.try_to_date(text, "yyyy-MM-dd")
        )
    return F.col(f"`{name}`")


def read_site_workbooks(spark: SparkSession, folder: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """The site table from every ``*.xlsx`` workbook under ``folder`` (one sheet by name)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("content")
    wanted = [f.name for f in DETECTOR_SITES.fields]
    texts = files.mapInPandas(_read_workbooks(sheet, wanted), ", ".join(f"`{name}` string" for name in wanted))
    return texts.select(*[_typed(f.name, f.dataType.simpleString()).alias(f.name) for f in DETECTOR_SITES.fields])
