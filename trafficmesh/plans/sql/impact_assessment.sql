WITH means AS (
    SELECT *, CAST(timestamp[1:10] AS DATE) AS day, timestamp[12:13] AS hour FROM @segment_kpi_mean
),
slots AS (
    SELECT vehicle_type, kpi_type, geom_id, name_road_segment, dayofweek(day) AS weekday, hour,
           avg(value) FILTER (day < change_day) AS before, avg(value) FILTER (day >= change_day) AS after
    FROM means, (SELECT date_trunc('month', max(day)) AS change_day FROM means) GROUP BY ALL
)
SELECT vehicle_type, kpi_type, geom_id, name_road_segment, count(*) AS slots, avg(before) AS before, avg(after) AS after,
       CASE WHEN avg(before) > 0 THEN avg(after) / avg(before) END AS ratio
FROM slots WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY ALL
