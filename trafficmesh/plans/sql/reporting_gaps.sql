WITH reported AS (
    SELECT DISTINCT detid_15, tag::TIMESTAMP + to_hours(hour) AS moment FROM @clean_readings
),
expected AS (
    SELECT DISTINCT DET_ID15 AS detid_15, moment
    FROM detector_sites, (SELECT unnest(range(min(moment), max(moment) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS moment FROM reported)
),
missing AS (
    SELECT *, moment - to_hours(row_number() OVER (PARTITION BY detid_15 ORDER BY moment)) AS run
    FROM expected ANTI JOIN reported USING (detid_15, moment)
)
SELECT detid_15, strftime(min(moment), '%Y-%m-%d %H:00') AS first_hour, strftime(max(moment), '%Y-%m-%d %H:00') AS last_hour, count(*) AS hours
FROM missing GROUP BY detid_15, run
