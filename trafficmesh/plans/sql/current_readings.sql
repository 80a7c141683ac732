SELECT * FROM @clean_readings
QUALIFY row_number() OVER (
    PARTITION BY detid_15, tag, hour
    ORDER BY received_at DESC, source_file DESC, qualitaet DESC NULLS LAST,
             q_kfz_det_hr DESC NULLS LAST, v_kfz_det_hr DESC NULLS LAST,
             q_pkw_det_hr DESC NULLS LAST, v_pkw_det_hr DESC NULLS LAST,
             q_lkw_det_hr DESC NULLS LAST, v_lkw_det_hr DESC NULLS LAST
) = 1
