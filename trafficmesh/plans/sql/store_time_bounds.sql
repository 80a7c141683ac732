SELECT min(CAST(substr(timestamp, 1, 10) AS DATE)) AS first_day,
       max(CAST(substr(timestamp, 1, 10) AS DATE)) AS last_day,
       min(CAST(substr(timestamp, 12, 2) AS INTEGER)) AS first_hour,
       max(CAST(substr(timestamp, 12, 2) AS INTEGER)) AS last_hour
FROM snapshot_store
