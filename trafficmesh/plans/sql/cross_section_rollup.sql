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
assigned AS (SELECT DISTINCT DET_ID15, MQ_ID15 FROM lane_assignments),
expected AS (SELECT DISTINCT MQ_ID15, NUMBER_DET FROM cross_sections),
rows AS (
    SELECT a.MQ_ID15, x.NUMBER_DET, c.* FROM clean c
    JOIN assigned a ON a.DET_ID15 = c.detid_15
    JOIN expected x ON x.MQ_ID15 = a.MQ_ID15
    WHERE c.qualitaet >= 0.75
)
SELECT MQ_ID15, tag, hour, CAST(1.0 AS DOUBLE) AS qualitaet,
       sum(q_kfz_det_hr) AS q_kfz_mq_hr, CASE WHEN sum(q_kfz_det_hr) FILTER (WHERE q_kfz_det_hr IS NOT NULL AND v_kfz_det_hr IS NOT NULL) <> 0 THEN
                sum(q_kfz_det_hr * v_kfz_det_hr) FILTER (WHERE q_kfz_det_hr IS NOT NULL AND v_kfz_det_hr IS NOT NULL)
                / sum(q_kfz_det_hr) FILTER (WHERE q_kfz_det_hr IS NOT NULL AND v_kfz_det_hr IS NOT NULL) END AS v_kfz_mq_hr,
       sum(q_pkw_det_hr) AS q_pkw_mq_hr, CASE WHEN sum(q_pkw_det_hr) FILTER (WHERE q_pkw_det_hr IS NOT NULL AND v_pkw_det_hr IS NOT NULL) <> 0 THEN
                sum(q_pkw_det_hr * v_pkw_det_hr) FILTER (WHERE q_pkw_det_hr IS NOT NULL AND v_pkw_det_hr IS NOT NULL)
                / sum(q_pkw_det_hr) FILTER (WHERE q_pkw_det_hr IS NOT NULL AND v_pkw_det_hr IS NOT NULL) END AS v_pkw_mq_hr,
       sum(q_lkw_det_hr) AS q_lkw_mq_hr, CASE WHEN sum(q_lkw_det_hr) FILTER (WHERE q_lkw_det_hr IS NOT NULL AND v_lkw_det_hr IS NOT NULL) <> 0 THEN
                sum(q_lkw_det_hr * v_lkw_det_hr) FILTER (WHERE q_lkw_det_hr IS NOT NULL AND v_lkw_det_hr IS NOT NULL)
                / sum(q_lkw_det_hr) FILTER (WHERE q_lkw_det_hr IS NOT NULL AND v_lkw_det_hr IS NOT NULL) END AS v_lkw_mq_hr
FROM rows
GROUP BY MQ_ID15, tag, hour
HAVING count(DISTINCT detid_15) = min(NUMBER_DET)
