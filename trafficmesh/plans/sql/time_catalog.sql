SELECT DISTINCT timestamp, CAST(substr(timestamp, 1, 10) AS DATE) AS day,
       CAST(substr(timestamp, 12, 2) AS INTEGER) AS hour
FROM snapshot_store
