WITH distinct_rows AS (
    SELECT DISTINCT detid_15, interval_start, is_valid, q_kfz, v_kfz, q_pkw, v_pkw, q_lkw, v_lkw FROM interval_readings
),
flagged AS (SELECT *, coalesce(is_valid, FALSE) AS ok FROM distinct_rows),
hours AS (
    SELECT detid_15, CAST(interval_start AS DATE) AS tag, CAST(hour(interval_start) AS INTEGER) AS hour,
           count(DISTINCT interval_start) FILTER (WHERE ok) / 12.0 AS qualitaet,
           sum(q_kfz) FILTER (WHERE ok) AS q_kfz_det_hr,
           CASE WHEN sum(q_kfz) FILTER (WHERE ok AND q_kfz IS NOT NULL AND v_kfz IS NOT NULL) <> 0 THEN
                sum(q_kfz * v_kfz) FILTER (WHERE ok AND q_kfz IS NOT NULL AND v_kfz IS NOT NULL)
                / sum(q_kfz) FILTER (WHERE ok AND q_kfz IS NOT NULL AND v_kfz IS NOT NULL) END AS v_kfz_det_hr,
           sum(q_pkw) FILTER (WHERE ok) AS q_pkw_det_hr,
           CASE WHEN sum(q_pkw) FILTER (WHERE ok AND q_pkw IS NOT NULL AND v_pkw IS NOT NULL) <> 0 THEN
                sum(q_pkw * v_pkw) FILTER (WHERE ok AND q_pkw IS NOT NULL AND v_pkw IS NOT NULL)
                / sum(q_pkw) FILTER (WHERE ok AND q_pkw IS NOT NULL AND v_pkw IS NOT NULL) END AS v_pkw_det_hr,
           sum(q_lkw) FILTER (WHERE ok) AS q_lkw_det_hr,
           CASE WHEN sum(q_lkw) FILTER (WHERE ok AND q_lkw IS NOT NULL AND v_lkw IS NOT NULL) <> 0 THEN
                sum(q_lkw * v_lkw) FILTER (WHERE ok AND q_lkw IS NOT NULL AND v_lkw IS NOT NULL)
                / sum(q_lkw) FILTER (WHERE ok AND q_lkw IS NOT NULL AND v_lkw IS NOT NULL) END AS v_lkw_det_hr
    FROM flagged
    GROUP BY detid_15, CAST(interval_start AS DATE), hour(interval_start)
)
SELECT * FROM hours WHERE qualitaet >= 0.75
