WITH located AS (
    SELECT c.detid_15, c.tag, c.hour, c.q_kfz_det_hr, s.LAENGE_WGS84 AS lon, s.BREITE_WGS84 AS lat
    FROM @clean_readings c JOIN detector_sites s ON s.DET_ID15 = c.detid_15
    WHERE s.LAENGE_WGS84 IS NOT NULL AND s.BREITE_WGS84 IS NOT NULL
)
SELECT detid_15, strftime(tag, '%Y-%m-%d') || printf(' %02d:00', hour) AS timestamp,
       'all' AS vehicle_type, 'number_of_vehicles' AS kpi_type, CAST(q_kfz_det_hr AS DOUBLE) AS value,
       {'type': 'Point', 'coordinates': [lon, lat]} AS geometry
FROM located WHERE (tag, hour) = (SELECT (tag, hour) FROM located ORDER BY tag DESC, hour DESC LIMIT 1)
