WITH each AS (
    SELECT timestamp, vehicle_type, kpi_type, unnest(features) AS f, generate_subscripts(features, 1) AS place
    FROM @latest_snapshot_per_key
),
boxes AS (
    SELECT *, list_transform(f.geometry.coordinates, lambda c: c[1]) AS lons,
           list_transform(f.geometry.coordinates, lambda c: radians(c[2])) AS lats
    FROM each
),
columns_met AS (
    SELECT *, unnest(range(CAST(floor((list_min(lons) + 180) / 360 * 4096) AS INT), CAST(floor((list_max(lons) + 180) / 360 * 4096) AS INT) + 1)) AS x
    FROM boxes WHERE len(lons) > 0
),
tiles AS (
    SELECT *, unnest(range(
        CAST(floor((1 - ln(tan(list_max(lats)) + 1 / cos(list_max(lats))) / pi()) / 2 * 4096) AS INT),
        CAST(floor((1 - ln(tan(list_min(lats)) + 1 / cos(list_min(lats))) / pi()) / 2 * 4096) AS INT) + 1)) AS y
    FROM columns_met
)
SELECT timestamp, vehicle_type, kpi_type, 12 AS zoom, CAST(x AS INT) AS x, CAST(y AS INT) AS y, list(f ORDER BY place) AS features
FROM tiles GROUP BY ALL
