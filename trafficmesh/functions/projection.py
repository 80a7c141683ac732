"""WGS84 <-> UTM (transverse Mercator) as Spark column expressions.

Distances between detectors and roads must be measured in metres, so points
and road vertices are projected to UTM (zone 33N by default, EPSG:32633).
The projection is the Krüger series in the form given by Karney (2011,
"Transverse Mercator with an accuracy of a few nanometers"), truncated after
the third order in the third flattening ``n``: the truncation error is about
0.05 mm in the forward direction and 5e-10 degrees in the inverse.

Everything is built from Spark math built-ins, so the projection runs inside
whole-stage codegen with no Python on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid and the UTM grid constants.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563
SCALE_FACTOR = 0.9996
FALSE_EASTING = 500000.0
FALSE_NORTHING_NORTH = 0.0
DEFAULT_ZONE = 33

_N = FLATTENING / (2 - FLATTENING)
_E = math.sqrt(FLATTENING * (2 - FLATTENING))
_RECTIFYING_RADIUS = SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_KA = SCALE_FACTOR * _RECTIFYING_RADIUS

# Series coefficients (third order in n), forward, inverse and conformal-to-geodetic latitude.
_ALPHA = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16,
    13 * _N**2 / 48 - 3 * _N**3 / 5,
    61 * _N**3 / 240,
)
_BETA = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96,
    _N**2 / 48 + _N**3 / 15,
    17 * _N**3 / 480,
)
_DELTA = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3,
    7 * _N**2 / 3 - 8 * _N**3 / 5,
    56 * _N**3 / 15,
)


# Fixed-point steps from conformal to geodetic latitude (converged to double precision).
_LATITUDE_ITERATIONS = 6


def central_meridian(zone: int) -> float:
    """Central meridian of a UTM zone, in degrees."""
    return 6.0 * zone - 183.0


def add_utm(df: DataFrame, lon: str, lat: str, x_out: str, y_out: str, zone: int = DEFAULT_ZONE) -> DataFrame:
    """Add UTM metres of columns ``lon``/``lat`` as ``x_out``/``y_out``.

    The series is staged over three projections (t, then xi and eta, then
    the sums). Catalyst does not merge a projection into one that uses its
    costly outputs several times, so each term is computed once and the
    generated code stays small.
    """
    t0, t1, t2 = f"_{x_out}_t", f"_{x_out}_xi", f"_{x_out}_eta"
    lam = F.radians(F.col(lon) - F.lit(central_meridian(zone)))
    sin_phi = F.sin(F.radians(F.col(lat)))
    staged = df.withColumn(t0, F.sinh(F.atanh(sin_phi) - F.lit(_E) * F.atanh(F.lit(_E) * sin_phi)))
    staged = staged.withColumns(
        {
            t1: F.atan2(F.col(t0), F.cos(lam)),
            t2: F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + F.col(t0) * F.col(t0))),
        }
    )
    xi, eta = F.col(t1), F.col(t2)
    x_sum, y_sum = eta, xi
    for j, alpha in enumerate(_ALPHA, start=1):
        x_sum = x_sum + F.lit(alpha) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        y_sum = y_sum + F.lit(alpha) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    return staged.withColumns(
        {x_out: F.lit(FALSE_EASTING) + F.lit(_KA) * x_sum, y_out: F.lit(FALSE_NORTHING_NORTH) + F.lit(_KA) * y_sum}
    ).drop(t0, t1, t2)


def add_wgs84(df: DataFrame, x: str, y: str, lon_out: str, lat_out: str, zone: int = DEFAULT_ZONE) -> DataFrame:
    """Add WGS84 degrees of UTM columns ``x``/``y`` as ``lon_out``/``lat_out`` (staged like :func:`add_utm`)."""
    a, b, c, d = (f"_{lon_out}_{k}" for k in ("xi0", "eta0", "xi", "eta"))
    staged = df.withColumns(
        {a: (F.col(y) - F.lit(FALSE_NORTHING_NORTH)) / F.lit(_KA), b: (F.col(x) - F.lit(FALSE_EASTING)) / F.lit(_KA)}
    )
    xi, eta = F.col(a), F.col(b)
    for j, beta in enumerate(_BETA, start=1):
        xi = xi - F.lit(beta) * F.sin(F.lit(2.0 * j) * F.col(a)) * F.cosh(F.lit(2.0 * j) * F.col(b))
        eta = eta - F.lit(beta) * F.cos(F.lit(2.0 * j) * F.col(a)) * F.sinh(F.lit(2.0 * j) * F.col(b))
    staged = staged.withColumns({c: xi, d: eta})
    chi_name = f"_{lon_out}_chi"
    staged = staged.withColumn(chi_name, F.asin(F.sin(F.col(c)) / F.cosh(F.col(d))))
    # Geodetic latitude from conformal latitude chi: solve
    # tan(pi/4 + phi/2) * ((1 - e sin phi) / (1 + e sin phi))^(e/2) = tan(pi/4 + chi/2)
    # by fixed-point iteration; each step shrinks the error by about e^2.
    target = F.tan(F.lit(math.pi / 4) + F.col(chi_name) / 2)
    phi_names = []
    previous = chi_name
    for k in range(_LATITUDE_ITERATIONS):
        name = f"_{lon_out}_phi{k}"
        es = F.lit(_E) * F.sin(F.col(previous))
        ratio = F.pow((F.lit(1.0) + es) / (F.lit(1.0) - es), F.lit(_E / 2))
        staged = staged.withColumn(name, F.lit(2.0) * F.atan(target * ratio) - F.lit(math.pi / 2))
        phi_names.append(name)
        previous = name
    lam = F.atan2(F.sinh(F.col(d)), F.cos(F.col(c)))
    return staged.withColumns(
        {lon_out: F.lit(central_meridian(zone)) + F.degrees(lam), lat_out: F.degrees(F.col(previous))}
    ).drop(a, b, c, d, chi_name, *phi_names)
