SELECT DISTINCT timestamp FROM snapshot_store
WHERE timestamp BETWEEN (SELECT min(timestamp) FROM snapshot_store) AND (SELECT max(timestamp) FROM snapshot_store)
