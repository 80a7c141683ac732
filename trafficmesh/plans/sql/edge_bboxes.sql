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
)
SELECT edge_id,
       list_min(list_transform(geometry, lambda p: p[1])) AS minx,
       list_min(list_transform(geometry, lambda p: p[2])) AS miny,
       list_max(list_transform(geometry, lambda p: p[1])) AS maxx,
       list_max(list_transform(geometry, lambda p: p[2])) AS maxy
FROM road
