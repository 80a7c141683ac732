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
),
pieces AS (
    SELECT a.edge_id, a.x_m AS a_x, a.y_m AS a_y, coalesce(b.x_m, a.x_m) AS b_x, coalesce(b.y_m, a.y_m) AS b_y
    FROM vproj a LEFT JOIN vproj b ON b.edge_id = a.edge_id AND b.pos = a.pos + 1
    WHERE b.edge_id IS NOT NULL OR a.pos = 0
),
pts AS (
    SELECT DISTINCT LAENGE_WGS84 AS lon, BREITE_WGS84 AS lat FROM detector_sites
    WHERE LAENGE_WGS84 IS NOT NULL AND BREITE_WGS84 IS NOT NULL
),
pproj_t AS (
    SELECT lon, lat, sinh(atanh(sin(radians(lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(lat)))) AS t,
           radians(lon - 15.0) AS lam
    FROM pts
),
pproj_xe AS (
    SELECT lon, lat, atan2(t, cos(lam)) AS xi, atanh(sin(lam) / sqrt(1.0 + t * t)) AS eta FROM pproj_t
),
pproj AS (
    SELECT lon, lat,
           500000.0 + 6364902.166165086 * (eta + 0.0008377318188192541 * cos(2.0 * xi) * sinh(2.0 * eta) + 7.608496958699166e-07 * cos(4.0 * xi) * sinh(4.0 * eta) + 1.2034877875966646e-09 * cos(6.0 * xi) * sinh(6.0 * eta)) AS x,
           6364902.166165086 * (xi + 0.0008377318188192541 * sin(2.0 * xi) * cosh(2.0 * eta) + 7.608496958699166e-07 * sin(4.0 * xi) * cosh(4.0 * eta) + 1.2034877875966646e-09 * sin(6.0 * xi) * cosh(6.0 * eta)) AS y
    FROM pproj_xe
),
cand AS (
    SELECT pt.lon, pt.lat, pc.edge_id,
           min(sqrt(power(pt.x - (pc.a_x + t * (pc.b_x - pc.a_x)), 2) + power(pt.y - (pc.a_y + t * (pc.b_y - pc.a_y)), 2))) AS dist_m
    FROM pproj pt CROSS JOIN (
        SELECT *, (b_x - a_x) * (b_x - a_x) + (b_y - a_y) * (b_y - a_y) AS len2 FROM pieces
    ) pc
    CROSS JOIN LATERAL (
        SELECT CASE WHEN pc.len2 > 0
                    THEN greatest(0.0, least(1.0, ((pt.x - pc.a_x) * (pc.b_x - pc.a_x) + (pt.y - pc.a_y) * (pc.b_y - pc.a_y)) / pc.len2))
                    ELSE 0.0 END AS t
    )
    GROUP BY pt.lon, pt.lat, pc.edge_id
),
nearest AS (
    SELECT lon, lat, edge_id, dist_m FROM (
        SELECT *, min(dist_m) OVER (PARTITION BY lon, lat) AS best FROM cand
    ) WHERE dist_m <= best + 1e-6
),
clean AS (
    SELECT detid_15,
           CAST(try_strptime(tag, '%d.%m.%Y') AS DATE) AS tag,
           CAST(stunde AS INTEGER) AS hour,
           qualitaet,
           q_kfz_det_hr,
           CASE WHEN NOT isnan(v_kfz_det_hr) THEN v_kfz_det_hr END AS v_kfz_det_hr,
           q_pkw_det_hr,
           CASE WHEN NOT isnan(v_pkw_det_hr) THEN v_pkw_det_hr END AS v_pkw_det_hr,
           q_lkw_det_hr,
           CASE WHEN NOT isnan(v_lkw_det_hr) THEN v_lkw_det_hr END AS v_lkw_det_hr,
           source_file,
           received_at
    FROM hourly_readings
    WHERE regexp_full_match(tag, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
      AND try_strptime(tag, '%d.%m.%Y') IS NOT NULL
      AND stunde BETWEEN 0 AND 23
),
located AS (
    SELECT * FROM detector_sites WHERE LAENGE_WGS84 IS NOT NULL AND BREITE_WGS84 IS NOT NULL
),
enriched AS (
    SELECT c.*, s.MQ_KURZNAME, s.STRASSE, s.POSITION, s.SPUR, s.LAENGE_WGS84, s.BREITE_WGS84,
           s.INBETRIEBNAHME, s.LAENGE_WGS84 AS lon, s.BREITE_WGS84 AS lat
    FROM clean c JOIN located s ON s.DET_ID15 = c.detid_15
),
matched AS (
    SELECT en.detid_15, en.tag, en.hour, strftime(en.tag, '%Y-%m-%d') || ' ' || lpad(CAST(en.hour AS VARCHAR), 2, '0') || ':00' AS timestamp,
           nr.edge_id, r.geom_id,
           coalesce(array_to_string(list_sort(list_distinct(r.name)), ', '), en.STRASSE) AS name_road_segment,
           nr.dist_m, en.q_kfz_det_hr, en.v_kfz_det_hr, en.q_pkw_det_hr, en.v_pkw_det_hr, en.q_lkw_det_hr, en.v_lkw_det_hr
    FROM enriched en
    JOIN nearest nr ON nr.lon = en.lon AND nr.lat = en.lat
    JOIN road r ON r.edge_id = nr.edge_id
)
SELECT * FROM matched
