WITH clean AS (
    SELECT detid_15,
           CAST(try_strptime(tag, '%d.%m.%Y') AS DATE) AS tag,
           CAST(stunde AS INTEGER) AS hour,
           qualitaet,
           q_kfz_det_hr,
           CASE WHEN NOT isnan(v_kfz_det_hr) THEN v_kfz_det_hr END AS v_kfz_det_hr,
           q_pkw_det_hr,
           CASE WHEN NOT isnan(v_pkw_det_hr) THEN v_pkw_det_hr END AS v_pkw_det_hr,
           q_lkw_det_hr,
           CASE WHEN NOT isnan(v_lkw_det_hr) THEN v_lkw_det_hr END AS v_lkw_det_hr,
           source_file,
           received_at
    FROM hourly_readings
    WHERE regexp_full_match(tag, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
      AND try_strptime(tag, '%d.%m.%Y') IS NOT NULL
      AND stunde BETWEEN 0 AND 23
),
located AS (
    SELECT * FROM detector_sites WHERE LAENGE_WGS84 IS NOT NULL AND BREITE_WGS84 IS NOT NULL
),
enriched AS (
    SELECT c.*, s.MQ_KURZNAME, s.STRASSE, s.POSITION, s.SPUR, s.LAENGE_WGS84, s.BREITE_WGS84,
           s.INBETRIEBNAHME, s.LAENGE_WGS84 AS lon, s.BREITE_WGS84 AS lat
    FROM clean c JOIN located s ON s.DET_ID15 = c.detid_15
),
counts AS (
    SELECT count(*) AS total,
           count(detid_15) AS c0,
           count(tag) AS c1,
           count(hour) AS c2,
           count(qualitaet) AS c3,
           count(q_kfz_det_hr) AS c4,
           count(v_kfz_det_hr) AS c5,
           count(q_pkw_det_hr) AS c6,
           count(v_pkw_det_hr) AS c7,
           count(q_lkw_det_hr) AS c8,
           count(v_lkw_det_hr) AS c9,
           count(source_file) AS c10,
           count(received_at) AS c11,
           count(MQ_KURZNAME) AS c12,
           count(STRASSE) AS c13,
           count(POSITION) AS c14,
           count(SPUR) AS c15,
           count(LAENGE_WGS84) AS c16,
           count(BREITE_WGS84) AS c17,
           count(INBETRIEBNAHME) AS c18,
           count(lon) AS c19,
           count(lat) AS c20
    FROM enriched
)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, non_null, rows FROM (
SELECT 1 AS position, 'detid_15' AS column_name, 'bigint' AS data_type, c0 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 2 AS position, 'tag' AS column_name, 'date' AS data_type, c1 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 3 AS position, 'hour' AS column_name, 'int' AS data_type, c2 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 4 AS position, 'qualitaet' AS column_name, 'double' AS data_type, c3 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 5 AS position, 'q_kfz_det_hr' AS column_name, 'bigint' AS data_type, c4 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 6 AS position, 'v_kfz_det_hr' AS column_name, 'double' AS data_type, c5 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 7 AS position, 'q_pkw_det_hr' AS column_name, 'bigint' AS data_type, c6 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 8 AS position, 'v_pkw_det_hr' AS column_name, 'double' AS data_type, c7 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 9 AS position, 'q_lkw_det_hr' AS column_name, 'bigint' AS data_type, c8 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 10 AS position, 'v_lkw_det_hr' AS column_name, 'double' AS data_type, c9 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 11 AS position, 'source_file' AS column_name, 'string' AS data_type, c10 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 12 AS position, 'received_at' AS column_name, 'timestamp' AS data_type, c11 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 13 AS position, 'MQ_KURZNAME' AS column_name, 'string' AS data_type, c12 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 14 AS position, 'STRASSE' AS column_name, 'string' AS data_type, c13 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 15 AS position, 'POSITION' AS column_name, 'string' AS data_type, c14 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 16 AS position, 'SPUR' AS column_name, 'string' AS data_type, c15 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 17 AS position, 'LAENGE_WGS84' AS column_name, 'double' AS data_type, c16 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 18 AS position, 'BREITE_WGS84' AS column_name, 'double' AS data_type, c17 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 19 AS position, 'INBETRIEBNAHME' AS column_name, 'date' AS data_type, c18 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 20 AS position, 'lon' AS column_name, 'double' AS data_type, c19 AS non_null, total AS rows FROM counts
UNION ALL
SELECT 21 AS position, 'lat' AS column_name, 'double' AS data_type, c20 AS non_null, total AS rows FROM counts
)
