WITH sites AS (
    SELECT DET_ID15, LAENGE_WGS84 AS lon, BREITE_WGS84 AS lat FROM detector_sites
    WHERE LAENGE_WGS84 IS NOT NULL AND BREITE_WGS84 IS NOT NULL
),
proj_t AS (
    SELECT DET_ID15, lon, lat, sinh(atanh(sin(radians(lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(lat)))) AS t,
           radians(lon - 15.0) AS lam
    FROM sites
),
proj_xe AS (
    SELECT DET_ID15, lon, lat, atan2(t, cos(lam)) AS xi, atanh(sin(lam) / sqrt(1.0 + t * t)) AS eta FROM proj_t
),
proj AS (
    SELECT DET_ID15, lon, lat,
           500000.0 + 6364902.166165086 * (eta + 0.0008377318188192541 * cos(2.0 * xi) * sinh(2.0 * eta) + 7.608496958699166e-07 * cos(4.0 * xi) * sinh(4.0 * eta) + 1.2034877875966646e-09 * cos(6.0 * xi) * sinh(6.0 * eta)) AS x_m,
           6364902.166165086 * (xi + 0.0008377318188192541 * sin(2.0 * xi) * cosh(2.0 * eta) + 7.608496958699166e-07 * sin(4.0 * xi) * cosh(4.0 * eta) + 1.2034877875966646e-09 * sin(6.0 * xi) * cosh(6.0 * eta)) AS y_m
    FROM proj_xe
)
SELECT DET_ID15, lon, lat, x_m, y_m FROM proj
