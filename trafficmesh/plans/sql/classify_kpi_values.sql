WITH feats AS (
    SELECT timestamp, vehicle_type, kpi_type, batch_id, tag, unnest(features) AS f FROM snapshot_store
),
vals AS (
    SELECT timestamp, vehicle_type, kpi_type, batch_id, f.id AS id, f.properties.value AS value,
           coalesce(contains(lower(kpi_type), 'speed'), FALSE) AS speed
    FROM feats
)
SELECT timestamp, vehicle_type, kpi_type, batch_id, id, value,
       CASE WHEN speed THEN
            CASE WHEN value > 70 THEN '70+ km/h' WHEN value > 60 THEN '61-70 km/h' WHEN value > 50 THEN '51-60 km/h'
                 WHEN value > 40 THEN '41-50 km/h' WHEN value > 30 THEN '31-40 km/h' WHEN value > 20 THEN '21-30 km/h'
                 WHEN value > 0 THEN '1-20 km/h' ELSE '0 km/h' END
       ELSE
            CASE WHEN value > 2000 THEN '2000+' WHEN value > 1000 THEN '1001-2000' WHEN value > 500 THEN '501-1000'
                 WHEN value > 200 THEN '201-500' WHEN value > 100 THEN '101-200' WHEN value > 50 THEN '51-100'
                 WHEN value > 20 THEN '21-50' ELSE '0-20' END
       END AS class_label,
       CASE WHEN speed THEN
            CASE WHEN value > 70 THEN '#1A9850' WHEN value > 60 THEN '#66BD63' WHEN value > 50 THEN '#A6D96A'
                 WHEN value > 40 THEN '#D9EF8B' WHEN value > 30 THEN '#FEE08B' WHEN value > 20 THEN '#FDAE61'
                 WHEN value > 0 THEN '#F46D43' ELSE '#D73027' END
       ELSE
            CASE WHEN value > 2000 THEN '#A50026' WHEN value > 1000 THEN '#D73027' WHEN value > 500 THEN '#F46D43'
                 WHEN value > 200 THEN '#FDAE61' WHEN value > 100 THEN '#FEE08B' WHEN value > 50 THEN '#D9EF8B'
                 WHEN value > 20 THEN '#A6D96A' ELSE '#66BD63' END
       END AS color
FROM vals
