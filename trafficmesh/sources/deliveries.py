"""Raw hourly-reading deliveries: gzipped ``;``-separated CSV files with a header."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficmesh.operators.joins import sized_join
from trafficmesh.schemas import KPI_READING_COLUMNS, RAW_READINGS
from trafficmesh.sources.tables import checkpoint_root

KEY_COLUMN = "detid_15"  # every delivery has it, so it tells the header line
MAX_FIELDS = 64


def _typed(src: str, type_name: str) -> Column:
    if type_name == "double":
        text = F.lower(F.trim(F.col(f"`{src}`").cast("string")))
        return F.when(text == "nan", F.lit(float("nan"))).otherwise(F.expr(f"try_cast(trim(`{src}`) AS double)"))
    if type_name == "string":
        return F.col(f"`{src}`").cast("string")
    # Whole numbers may be written with a decimal part of zero.
    number = f"try_cast(trim(`{src}`) AS decimal(38, 6))"
    return F.expr(f"CASE WHEN {number} = floor({number}) THEN try_cast({number} AS {type_name}) END")


def bind_by_name(raw: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Cast columns to the reading schema by header name, not by position.

    A column missing from a delivery becomes null (a KPI absent from the file
    then yields no snapshots for that KPI); unparsable numbers become null,
    and the text ``NaN`` becomes NaN so that cleaning turns it into null like
    any other NaN. ``extra`` supplies values for columns the files lack.
    """
    present = {c.lower(): c for c in raw.columns}
    extra = extra or {}
    cols = []
    for field in RAW_READINGS.fields:
        src = present.get(field.name.lower())
        if src is not None and raw.schema[src].dataType == field.dataType:
            cols.append(F.col(f"`{src}`").alias(field.name))
        elif src is not None:
            cols.append(_typed(src, field.dataType.simpleString()).alias(field.name))
        elif field.name in extra:
            cols.append(extra[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def missing_kpi_columns(raw: DataFrame) -> list[str]:
    """KPI columns that a delivery does not carry at all."""
    present = {c.lower() for c in raw.columns}
    return [c for c in KPI_READING_COLUMNS if c not in present]


def _or_fail(holds: Column, *message: Column | str) -> Column:
    """``holds``, as a filter that stops the job with a message where it does not hold."""
    return holds | F.raise_error(F.concat(*[m if isinstance(m, Column) else F.lit(m) for m in message])).cast("boolean")


def _fields(count: int) -> list[str]:
    return [f"_c{i}" for i in range(count)]


def _is_key(field: Column) -> Column:
    return F.coalesce(F.lower(F.trim(field)) == KEY_COLUMN, F.lit(False))


def _headers(spark: SparkSession, path: str, max_fields: int = MAX_FIELDS) -> DataFrame:
    """Column names in each file's header, in lower case.

    Only lines that mention the key column are split into fields. One more field
    than ``max_fields`` is read, to notice wider files.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    schema = ", ".join(f"{f} string" for f in _fields(max_fields + 1))
    split = lines.where(F.lower("value").contains(KEY_COLUMN)).select("file", F.from_csv("value", schema, {"sep": ";"}).alias("line"))
    fields = split.select("file", F.array(*[F.col(f"line.{f}") for f in _fields(max_fields + 1)]).alias("fields"))
    headers = fields.where(F.exists("fields", _is_key)).select("file", F.transform("fields", lambda f: F.lower(F.trim(f))).alias("names"))
    headers = headers.groupBy("file").agg(F.min("names").alias("names"))
    fits = F.get("names", F.lit(max_fields)).isNull()
    return headers.where(_or_fail(fits, F.col("file"), f" has more than {max_fields} columns: raise max_fields"))


def delivered_columns(spark: SparkSession, path: str) -> set[str]:
    """Names of all columns that occur in the files' headers."""
    names = _headers(spark, path).select(F.explode("names").alias("name")).where("name is not null").distinct()
    return {row["name"] for row in names.collect()}


def read_readings_csv(spark: SparkSession, path: str, max_fields: int = MAX_FIELDS) -> DataFrame:
    """Scan delivery files (a folder or glob) into the raw reading schema.

    Each file's own header says where its columns are; a column that a file
    lacks is null in its rows. ``source_file`` and ``received_at`` come from
    the file's name and modification time when the file does not carry them.
    A file with data but no header line, or with more than ``max_fields``
    columns, stops the job with an error that names it.
    Gzip does not split, so parallelism comes from the number of files.
    Headers are looked up once, so that lines are split into no more fields than some file has.
    """
    checkpoint_root(spark)
    places = [F.array_position("names", f.name.lower()).cast("int").alias(f"_at_{f.name}") for f in RAW_READINGS.fields]
    last = F.array_max(F.transform("names", lambda n, i: F.when(n.isNotNull(), i + 1)))
    headers = _headers(spark, path, max_fields).select("file", last.alias("_width"), *places).checkpoint(eager=True)
    # One number.
    fields = _fields(headers.agg(F.max("_width")).first()[0] or 1)
    lines = spark.read.csv(path, sep=";", header=False, schema=", ".join(f"{f} string" for f in fields)).select(
        *fields,
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    lines = lines.where(~reduce(or_, [_is_key(F.col(f)) for f in fields]))
    rows = sized_join(lines, headers, ["file"], "left")
    rows = rows.where(_or_fail(F.col("_width").isNotNull(), F.col("file"), f" has no header line with {KEY_COLUMN}"))
    named = rows.select(
        "file_name",
        "modified",
        *[F.get(F.array(*fields), F.col(f"_at_{f.name}") - 1).alias(f.name) for f in RAW_READINGS.fields],
    )
    return bind_by_name(
        named.withColumns(
            {
                "source_file": F.coalesce("source_file", "file_name"),
                "received_at": F.coalesce(F.expr("try_cast(received_at AS timestamp)"), "modified"),
            }
        )
    )
