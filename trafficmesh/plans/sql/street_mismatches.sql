WITH streets AS (
    SELECT DISTINCT lon, lat, unnest(name) AS road_name
    FROM @nearest_segment JOIN @materialize_road_edges USING (edge_id)
),
keyed AS (
    SELECT *, replace(replace(trim(regexp_replace(lower(nfc_normalize(road_name)), '\s+', ' ', 'g')), 'ß', 'ss'), 'str.', 'strasse') AS k
    FROM streets WHERE trim(road_name) <> ''
),
sites AS (
    SELECT DISTINCT DET_ID15, LAENGE_WGS84 AS lon, BREITE_WGS84 AS lat, STRASSE,
           replace(replace(trim(regexp_replace(lower(nfc_normalize(STRASSE)), '\s+', ' ', 'g')), 'ß', 'ss'), 'str.', 'strasse') AS own
    FROM detector_sites WHERE DET_ID15 IS NOT NULL AND trim(STRASSE) <> ''
)
SELECT DET_ID15, lon, lat, STRASSE, list(DISTINCT road_name ORDER BY road_name) AS road_names
FROM sites JOIN keyed USING (lon, lat) GROUP BY ALL HAVING NOT bool_or(k = own)
