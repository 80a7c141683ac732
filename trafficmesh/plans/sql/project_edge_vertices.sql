WITH lines AS (
    SELECT e.u, e.v, e.key, e.name,
           CASE WHEN e.geometry IS NOT NULL THEN
                list_transform(string_split(regexp_extract(e.geometry, 'LINESTRING\s*\((.*)\)', 1), ','),
                               lambda p: list_transform(string_split_regex(trim(p), '\s+'), lambda z: CAST(z AS DOUBLE)))
                ELSE [[nu.x, nu.y], [nv.x, nv.y]] END AS geometry
    FROM graph_edges e
    LEFT JOIN graph_nodes nu ON nu.node_id = e.u
    LEFT JOIN graph_nodes nv ON nv.node_id = e.v
    WHERE e.geometry IS NOT NULL OR (nu.node_id IS NOT NULL AND nv.node_id IS NOT NULL)
),
numbered AS (
    SELECT row_number() OVER (ORDER BY u, v, key) - 1 AS edge_id, * FROM lines
),
road AS (
    SELECT edge_id, u, v, key, min(edge_id) OVER (PARTITION BY geometry) AS geom_id,
           CASE WHEN name IS NULL THEN NULL
                WHEN starts_with(name, '[') THEN regexp_extract_all(name, '''([^'']*)''', 1)
                ELSE [name] END AS name,
           geometry
    FROM numbered
),
vertices AS (
    SELECT edge_id, CAST(i - 1 AS INTEGER) AS pos, geometry[i][1] AS lon, geometry[i][2] AS lat
    FROM (SELECT edge_id, geometry, unnest(range(1, len(geometry) + 1)) AS i FROM road)
),
vproj_t AS (
    SELECT edge_id, pos, lon, lat, sinh(atanh(sin(radians(lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(lat)))) AS t,
           radians(lon - 15.0) AS lam
    FROM vertices
),
vproj_xe AS (
    SELECT edge_id, pos, lon, lat, atan2(t, cos(lam)) AS xi, atanh(sin(lam) / sqrt(1.0 + t * t)) AS eta FROM vproj_t
),
vproj AS (
    SELECT edge_id, pos, lon, lat,
           500000.0 + 6364902.166165086 * (eta + 0.0008377318188192541 * cos(2.0 * xi) * sinh(2.0 * eta) + 7.608496958699166e-07 * cos(4.0 * xi) * sinh(4.0 * eta) + 1.2034877875966646e-09 * cos(6.0 * xi) * sinh(6.0 * eta)) AS x_m,
           6364902.166165086 * (xi + 0.0008377318188192541 * sin(2.0 * xi) * cosh(2.0 * eta) + 7.608496958699166e-07 * sin(4.0 * xi) * cosh(4.0 * eta) + 1.2034877875966646e-09 * sin(6.0 * xi) * cosh(6.0 * eta)) AS y_m
    FROM vproj_xe
)
SELECT edge_id, pos, lon, lat, x_m, y_m FROM vproj
