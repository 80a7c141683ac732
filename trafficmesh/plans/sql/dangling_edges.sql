SELECT e.u, e.v, e.key, nu.node_id IS NULL AS missing_u, nv.node_id IS NULL AS missing_v,
       e.geometry IS NOT NULL AS has_geometry
FROM graph_edges e
LEFT JOIN graph_nodes nu ON nu.node_id = e.u
LEFT JOIN graph_nodes nv ON nv.node_id = e.v
WHERE nu.node_id IS NULL OR nv.node_id IS NULL
