"""Column names, declared schemas and the KPI mapping shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The six KPIs: (vehicle_type, kpi_type, reading column).
KPI_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("all", "number_of_vehicles", "q_kfz_det_hr"),
    ("all", "avg_speed", "v_kfz_det_hr"),
    ("cars", "number_of_vehicles", "q_pkw_det_hr"),
    ("cars", "avg_speed", "v_pkw_det_hr"),
    ("trucks", "number_of_vehicles", "q_lkw_det_hr"),
    ("trucks", "avg_speed", "v_lkw_det_hr"),
)

COUNT_COLUMNS = ("q_kfz_det_hr", "q_pkw_det_hr", "q_lkw_det_hr")
SPEED_COLUMNS = ("v_kfz_det_hr", "v_pkw_det_hr", "v_lkw_det_hr")
KPI_READING_COLUMNS = tuple(c for _, _, c in KPI_COLUMNS)

RAW_READINGS = T.StructType(
    [
        T.StructField("detid_15", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("stunde", T.IntegerType()),
        T.StructField("qualitaet", T.DoubleType()),
        T.StructField("q_kfz_det_hr", T.LongType()),
        T.StructField("v_kfz_det_hr", T.DoubleType()),
        T.StructField("q_pkw_det_hr", T.LongType()),
        T.StructField("v_pkw_det_hr", T.DoubleType()),
        T.StructField("q_lkw_det_hr", T.LongType()),
        T.StructField("v_lkw_det_hr", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CLEAN_READINGS = T.StructType(
    [
        T.StructField("detid_15", T.LongType()),
        T.StructField("tag", T.DateType()),
        T.StructField("hour", T.IntegerType()),
    ]
    + [f for f in RAW_READINGS.fields if f.name not in ("detid_15", "tag", "stunde")]
)

# Detector master-data columns carried onto every enriched reading.
SITE_COLUMNS = (
    "MQ_KURZNAME",
    "STRASSE",
    "POSITION",
    "SPUR",
    "LAENGE_WGS84",
    "BREITE_WGS84",
    "INBETRIEBNAHME",
)

DETECTOR_SITES = T.StructType(
    [
        T.StructField("DET_ID15", T.LongType()),
        T.StructField("MQ_KURZNAME", T.StringType()),
        T.StructField("STRASSE", T.StringType()),
        T.StructField("POSITION", T.StringType()),
        T.StructField("SPUR", T.StringType()),
        T.StructField("LAENGE_WGS84", T.DoubleType()),
        T.StructField("BREITE_WGS84", T.DoubleType()),
        T.StructField("INBETRIEBNAHME", T.DateType()),
    ]
)

ENRICHED_READINGS = T.StructType(
    list(CLEAN_READINGS.fields)
    + [f for f in DETECTOR_SITES.fields if f.name != "DET_ID15"]
    + [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)

LINE = T.ArrayType(T.ArrayType(T.DoubleType()))

FEATURE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "properties",
            T.StructType(
                [
                    T.StructField("name_road_segment", T.StringType()),
                    T.StructField("value", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", LINE),
                ]
            ),
        ),
        T.StructField("bbox", T.ArrayType(T.DoubleType())),
    ]
)

SNAPSHOT = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("kpi_type", T.StringType()),
        T.StructField("features", T.ArrayType(FEATURE)),
        T.StructField("tag", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

SNAPSHOT_KEY = ("timestamp", "vehicle_type", "kpi_type")

ROAD_EDGES = T.StructType(
    [
        T.StructField("edge_id", T.LongType()),
        T.StructField("u", T.LongType()),
        T.StructField("v", T.LongType()),
        T.StructField("key", T.IntegerType()),
        T.StructField("geom_id", T.LongType()),
        T.StructField("name", T.ArrayType(T.StringType())),
        T.StructField("geometry", LINE),
    ]
)

INTERVAL_READINGS = T.StructType(
    [
        T.StructField("detid_15", T.LongType()),
        T.StructField("interval_start", T.TimestampNTZType()),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("q_kfz", T.LongType()),
        T.StructField("v_kfz", T.DoubleType()),
        T.StructField("q_pkw", T.LongType()),
        T.StructField("v_pkw", T.DoubleType()),
        T.StructField("q_lkw", T.LongType()),
        T.StructField("v_lkw", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

HOURLY_ROLLUP = T.StructType(
    [
        T.StructField("detid_15", T.LongType()),
        T.StructField("tag", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("qualitaet", T.DoubleType()),
        T.StructField("q_kfz_det_hr", T.LongType()),
        T.StructField("v_kfz_det_hr", T.DoubleType()),
        T.StructField("q_pkw_det_hr", T.LongType()),
        T.StructField("v_pkw_det_hr", T.DoubleType()),
        T.StructField("q_lkw_det_hr", T.LongType()),
        T.StructField("v_lkw_det_hr", T.DoubleType()),
    ]
)
