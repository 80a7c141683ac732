WITH frames AS (SELECT DISTINCT vehicle_type, kpi_type, timestamp FROM snapshot_store)
SELECT vehicle_type, kpi_type, count(*) AS n_frames, 0 AS start_idx, CAST(count(*) - 1 AS INTEGER) AS end_idx
FROM frames GROUP BY vehicle_type, kpi_type
