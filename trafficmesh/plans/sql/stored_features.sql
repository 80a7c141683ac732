WITH feats AS (
    SELECT timestamp, vehicle_type, kpi_type, batch_id, tag, unnest(features) AS f FROM snapshot_store
)
SELECT timestamp, vehicle_type, kpi_type, batch_id, tag, f.id AS id,
       f.properties.name_road_segment AS name_road_segment, f.properties.value AS value,
       f.geometry.coordinates AS coordinates, f.bbox AS bbox, CAST(len(f.geometry.coordinates) AS INTEGER) AS vertices
FROM feats
