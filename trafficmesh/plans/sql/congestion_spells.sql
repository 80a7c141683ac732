WITH slow AS (
    SELECT geom_id, name_road_segment, value, strptime(timestamp, '%Y-%m-%d %H:00') AS moment
    FROM @segment_kpi_mean
    WHERE vehicle_type = 'all' AND kpi_type = 'avg_speed' AND round(value, 6) BETWEEN 0 AND 20
),
runs AS (
    SELECT *, moment - to_hours(row_number() OVER (PARTITION BY geom_id, name_road_segment ORDER BY moment)) AS run FROM slow
)
SELECT geom_id, name_road_segment, strftime(min(moment), '%Y-%m-%d %H:00') AS first_hour,
       strftime(max(moment), '%Y-%m-%d %H:00') AS last_hour, count(*) AS hours, min(value) AS lowest_speed
FROM runs GROUP BY geom_id, name_road_segment, run
