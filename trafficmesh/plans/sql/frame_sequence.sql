WITH frames AS (SELECT DISTINCT vehicle_type, kpi_type, timestamp FROM snapshot_store),
ordered AS (
    SELECT vehicle_type, kpi_type, timestamp,
           CAST(row_number() OVER w - 1 AS INTEGER) AS idx,
           count(*) OVER (PARTITION BY vehicle_type, kpi_type) AS n,
           lead(timestamp) OVER w AS nxt,
           min(timestamp) OVER (PARTITION BY vehicle_type, kpi_type) AS first_ts
    FROM frames
    WINDOW w AS (PARTITION BY vehicle_type, kpi_type ORDER BY timestamp)
)
SELECT vehicle_type, kpi_type, timestamp, idx,
       CASE WHEN n > 1 THEN idx / (n - 1) * 100.0 ELSE 0.0 END AS progress,
       coalesce(nxt, first_ts) AS next_timestamp
FROM ordered
