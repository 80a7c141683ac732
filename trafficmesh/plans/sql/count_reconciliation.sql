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
)
SELECT detid_15, tag, hour, source_file, q_kfz_det_hr, q_pkw_det_hr, q_lkw_det_hr,
       q_kfz_det_hr - (q_pkw_det_hr + q_lkw_det_hr) AS gap
FROM clean
WHERE q_kfz_det_hr IS NOT NULL AND q_pkw_det_hr IS NOT NULL AND q_lkw_det_hr IS NOT NULL
  AND abs(q_kfz_det_hr - (q_pkw_det_hr + q_lkw_det_hr)) > 1
