SELECT timestamp, vehicle_type, kpi_type, features, tag, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, vehicle_type, kpi_type ORDER BY batch_id DESC) AS rn
    FROM snapshot_store
) WHERE rn = 1
