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
status AS (
    SELECT DET_ID15, bool_or(LAENGE_WGS84 IS NOT NULL AND BREITE_WGS84 IS NOT NULL) AS located
    FROM detector_sites GROUP BY DET_ID15
)
SELECT c.*, CASE WHEN s.DET_ID15 IS NULL THEN 'unknown_detector' ELSE 'unlocated' END AS reason
FROM clean c LEFT JOIN status s ON s.DET_ID15 = c.detid_15
WHERE NOT coalesce(s.located, FALSE)
