SELECT vehicle_type, kpi_type, geom_id, name_road_segment,
       CAST(isodow(CAST(timestamp[1:10] AS DATE)) AS INTEGER) AS weekday, CAST(timestamp[12:13] AS INTEGER) AS hour,
       avg(value) AS value, count(*) AS hours
FROM @segment_kpi_mean WHERE value IS NOT NULL GROUP BY ALL
