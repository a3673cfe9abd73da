"""Coordinate reference systems: classification and conversion to longitude and latitude.

Rasters come either in geographic coordinates (longitude/latitude; NAD83 is
taken as WGS84, they differ by a metre or two) or in the Albers equal-area
conic used for national grids (EPSG:5070). Zone layers may also come in web
Mercator or a UTM zone. Projections are column arithmetic, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALBERS_CODE = "EPSG:5070"
MERCATOR_CODE = "EPSG:3857"
UTM_PATTERN = "^EPSG:32[67](0[1-9]|[1-5][0-9]|60)$"
EARTH_RADIUS, WGS84_FLATTENING = 6378137.0, 1 / 298.257223563
# CRS strings accepted as geographic longitude/latitude.
GEOGRAPHIC_CODES = ("EPSG:4326", "EPSG:4269")
GEOGRAPHIC_PROJ_PREFIX = "+proj=longlat"


def is_albers(crs: Column) -> Column:
    return F.upper(F.trim(crs)) == F.lit(ALBERS_CODE)


def is_geographic(crs: Column) -> Column:
    return (F.upper(F.trim(crs)).isin(*GEOGRAPHIC_CODES)
            | F.trim(crs).startswith(GEOGRAPHIC_PROJ_PREFIX))


def crs_kind(crs: Column) -> Column:
    """'none' for a missing CRS, 'albers' for EPSG:5070, otherwise 'geographic'."""
    return (F.when(crs.isNull(), F.lit("none"))
            .when(is_albers(crs), F.lit("albers"))
            .otherwise(F.lit("geographic")))


def is_supported(crs: Column) -> Column:
    return crs.isNull() | is_albers(crs) | is_geographic(crs)


@dataclass(frozen=True)
class AlbersParams:
    """Ellipsoidal Albers equal-area conic (Snyder, Map Projections, 1987)."""

    a: float
    e2: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float = 0.0
    false_northing: float = 0.0

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)

    def _q(self, phi: float) -> float:
        s = math.sin(phi)
        e = self.e
        return (1 - self.e2) * (s / (1 - self.e2 * s * s)
                                - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    def _m(self, phi: float) -> float:
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - self.e2 * s * s)

    def constants(self) -> tuple[float, float, float, float]:
        """(n, C, rho0, q_pole) of the projection."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        q1, q2, q0 = self._q(p1), self._q(p2), self._q(p0)
        n = (m1 * m1 - m2 * m2) / (q2 - q1) if p1 != p2 else math.sin(p1)
        c = m1 * m1 + n * q1
        rho0 = self.a * math.sqrt(c - n * q0) / n
        q_pole = self._q(math.pi / 2)
        return n, c, rho0, q_pole


def _grs80_e2() -> float:
    f = 1 / 298.257222101
    return 2 * f - f * f


# EPSG:5070: NAD83 / Conus Albers on GRS80, standard parallels 29.5 and 45.5,
# origin 23N 96W, no false easting or northing.
CONUS_ALBERS = AlbersParams(a=6378137.0, e2=_grs80_e2(), lat1=29.5, lat2=45.5,
                            lat0=23.0, lon0=-96.0)


def _albers_steps(params: AlbersParams) -> list[tuple[str, Callable[[dict], Column]]]:
    """Named steps of the inverse from x and y, each a function of the values before it.

    Latitude comes from the authalic latitude by Snyder's series (3-18),
    refined by one Newton step of (3-16), so no iteration loop is needed.
    """
    n, c, rho0, q_pole = params.constants()
    a, e2, e = params.a, params.e2, params.e
    sign = 1.0 if n > 0 else -1.0
    c2 = e2 / 3 + 31 * e2 ** 2 / 180 + 517 * e2 ** 3 / 5040
    c4 = 23 * e2 ** 2 / 360 + 251 * e2 ** 3 / 3780
    c6 = 761 * e2 ** 3 / 45360

    def refined(v: dict) -> Column:
        s, part = v["sin"], 1 - e2 * v["sin"] * v["sin"]
        return F.degrees(v["phi"] + part * part / (2 * F.cos(v["phi"])) * (
            v["q"] / (1 - e2) - s / part + F.log((1 - e * s) / (1 + e * s)) / (2 * e)))

    return [
        ("east", lambda v: v["x"] - params.false_easting),
        ("south", lambda v: rho0 - (v["y"] - params.false_northing)),
        ("lon", lambda v: params.lon0 + F.degrees(F.atan2(sign * v["east"], sign * v["south"]) / n)),
        ("q", lambda v: (c - (v["east"] * v["east"] + v["south"] * v["south"]) * (n * n / (a * a))) / n),
        ("beta", lambda v: F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), v["q"] / q_pole)))),
        ("phi", lambda v: v["beta"] + c2 * F.sin(2 * v["beta"]) + c4 * F.sin(4 * v["beta"])
         + c6 * F.sin(6 * v["beta"])),
        ("sin", lambda v: F.sin(v["phi"])),
        ("lat", refined)]


def albers_to_lonlat(x: Column, y: Column, params: AlbersParams = CONUS_ALBERS) -> tuple[Column, Column]:
    """Inverse Albers as one expression: projected metres to (longitude, latitude) in degrees."""
    values = {"x": x, "y": y}
    for name, step in _albers_steps(params):
        values[name] = step(values)
    return values["lon"], values["lat"]


def with_albers_lonlat(df: DataFrame, x: str, y: str, lon: str, lat: str,
                       mask: Column | None = None, params: AlbersParams = CONUS_ALBERS) -> DataFrame:
    """Add ``lon``/``lat`` from projected ``x``/``y`` columns, staged as named steps.

    Each intermediate value is its own projected column, used several times
    by the next step, so the optimizer keeps the steps apart and every
    trigonometric term is evaluated once per row. Rows outside ``mask`` get NULL.
    """
    values = {"x": F.col(x) if mask is None else F.when(mask, F.col(x)), "y": F.col(y)}
    names = {"lon": lon, "lat": lat}
    steps = _albers_steps(params)
    for name, step in steps:
        column = names.get(name, f"_albers_{name}")
        df = df.withColumn(column, step(values))
        values[name] = F.col(column)
    # Rows outside the mask have no x, and so no latitude either.
    return df.drop(*[f"_albers_{name}" for name, _ in steps])


def lonlat_to_albers(lon: Column, lat: Column, params: AlbersParams = CONUS_ALBERS) -> tuple[Column, Column]:
    """Forward Albers: degrees to projected metres."""
    n, c, rho0, _ = params.constants()
    e2, e = params.e2, params.e
    s = F.sin(F.radians(lat))
    q = (1 - e2) * (s / (1 - e2 * s * s) - F.log((1 - e * s) / (1 + e * s)) / (2 * e))
    rho = params.a * F.sqrt(c - n * q) / n
    theta = n * F.radians(lon - params.lon0)
    return params.false_easting + rho * F.sin(theta), params.false_northing + rho0 - rho * F.cos(theta)


def mercator_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    """Inverse of the spherical Mercator of web maps (EPSG:3857)."""
    return F.degrees(x / EARTH_RADIUS), F.degrees(F.atan(F.sinh(y / EARTH_RADIUS)))


def utm_to_lonlat(x: Column, y: Column, code: Column) -> tuple[Column, Column]:
    """Inverse of the UTM zone of an ``EPSG:326zz`` (north) or ``EPSG:327zz`` (south) code.

    Series of Krüger to the fourth order in the third flattening, exact to well below a millimetre.
    """
    n = WGS84_FLATTENING / (2 - WGS84_FLATTENING)
    metres = 0.9996 * EARTH_RADIUS / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    to_sphere = (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360,
                 n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
                 17 * n ** 3 / 480 - 37 * n ** 4 / 840, 4397 * n ** 4 / 161280)
    to_latitude = (2 * n - 2 * n ** 2 / 3 - 2 * n ** 3 + 116 * n ** 4 / 45,
                   7 * n ** 2 / 3 - 8 * n ** 3 / 5 - 227 * n ** 4 / 45,
                   56 * n ** 3 / 15 - 136 * n ** 4 / 35, 4279 * n ** 4 / 630)
    south = F.substring(code, 8, 1) == "7"
    up = (y - F.when(south, 10_000_000.0).otherwise(0.0)) / metres
    east = (x - 500_000.0) / metres
    xi, eta = up, east
    for k, b in enumerate(to_sphere, 1):
        xi = xi - b * F.sin(2 * k * up) * F.cosh(2 * k * east)
        eta = eta - b * F.cos(2 * k * up) * F.sinh(2 * k * east)
    chi = F.asin(F.sin(xi) / F.cosh(eta))
    latitude = chi
    for k, d in enumerate(to_latitude, 1):
        latitude = latitude + d * F.sin(2 * k * chi)
    meridian = 6 * F.substring(code, 9, 2).cast("double") - 183
    return meridian + F.degrees(F.atan2(F.sinh(eta), F.cos(xi))), F.degrees(latitude)


def to_lonlat(crs: Column, x: Column, y: Column) -> tuple[Column, Column]:
    """(longitude, latitude) of a place in any supported system; other systems raise an error.

    A missing system counts as longitude and latitude.
    """
    code = F.upper(F.trim(crs))
    utm = code.rlike(UTM_PATTERN)
    systems = [(code == ALBERS_CODE, albers_to_lonlat(x, y)), (code == MERCATOR_CODE, mercator_to_lonlat(x, y)),
               (utm, utm_to_lonlat(x, y, code)), (crs.isNull() | is_geographic(crs), (x, y))]
    unknown = F.raise_error(F.concat(F.lit("unsupported coordinate system: "), crs)).cast("double")

    def pick(axis: int) -> Column:
        found = F.when(systems[0][0], systems[0][1][axis])
        for is_system, place in systems[1:]:
            found = found.when(is_system, place[axis])
        return found.otherwise(unknown)
    return pick(0), pick(1)
