"""Points, paths and the three distance models.

* flat: an equirectangular projection centred on France (2.5 E, 46.6 N), in
  km; used for the station-POI proximity table;
* haversine: a 6371 km sphere, in km; used for station-pair carbon;
* geodesic: the WGS84 ellipsoid, in metres (Vincenty's inverse formula,
  vectorised with NumPy over Arrow batches); used for search, trip lengths
  and nearest-station lookups.

The flat and haversine models are native column expressions; the geodesic
one is the only distance computed in Python workers, a batch at a time.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType

EARTH_RADIUS_KM = 6371.0
FLAT_ORIGIN_LON = 2.5
FLAT_ORIGIN_LAT = 46.6

# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_B = WGS84_A * (1.0 - WGS84_F)

POINT_TYPE = "struct<lon:double,lat:double>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point(lon, lat) -> Column:
    """A point struct (lon, lat); NULL when either coordinate is NULL."""
    lo, la = _col(lon).cast("double"), _col(lat).cast("double")
    return F.when(lo.isNotNull() & la.isNotNull(),
                  F.struct(lo.alias("lon"), la.alias("lat")))


# ---------------------------------------------------------------- flat model
def flat_x_km(lon) -> Column:
    return (F.radians(_col(lon) - F.lit(FLAT_ORIGIN_LON))
            * F.lit(math.cos(math.radians(FLAT_ORIGIN_LAT))) * F.lit(EARTH_RADIUS_KM))


def flat_y_km(lat) -> Column:
    return F.radians(_col(lat) - F.lit(FLAT_ORIGIN_LAT)) * F.lit(EARTH_RADIUS_KM)


def flat_distance_km(x1, y1, x2, y2) -> Column:
    return F.sqrt(F.pow(_col(x1) - _col(x2), 2) + F.pow(_col(y1) - _col(y2), 2))


# ----------------------------------------------------------- haversine model
def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


# ------------------------------------------------------------ geodesic model
def vincenty_m(lat1, lon1, lat2, lon2, max_iter: int = 50, tol: float = 1e-12):
    """Geodesic metres on WGS84 for NumPy arrays of degrees (Vincenty inverse).

    Iterates until every pair has converged (or ``max_iter``); NaN in gives
    NaN out; coincident points give 0.
    """
    f = WGS84_F
    phi1, phi2 = np.radians(np.asarray(lat1, float)), np.radians(np.asarray(lat2, float))
    big_l = np.radians(np.asarray(lon2, float) - np.asarray(lon1, float))
    u1, u2 = np.arctan((1 - f) * np.tan(phi1)), np.arctan((1 - f) * np.tan(phi2))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_iter):
            sl, cl = np.sin(lam), np.cos(lam)
            ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
            cs = su1 * su2 + cu1 * cu2 * cl
            sig = np.arctan2(ss, cs)
            sa = np.where(ss != 0, cu1 * cu2 * sl / np.where(ss != 0, ss, 1.0), 0.0)
            csa = 1.0 - sa * sa
            c2m = cs - np.where(csa != 0, 2.0 * su1 * su2 / np.where(csa != 0, csa, 1.0), 0.0)
            c = f / 16 * csa * (4 + f * (4 - 3 * csa))
            lam_prev = lam
            lam = big_l + (1 - c) * f * sa * (sig + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m)))
            if np.all(~(np.abs(lam - lam_prev) > tol)):
                break
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
        cs = su1 * su2 + cu1 * cu2 * cl
        sig = np.arctan2(ss, cs)
        sa = np.where(ss != 0, cu1 * cu2 * sl / np.where(ss != 0, ss, 1.0), 0.0)
        csa = 1.0 - sa * sa
        c2m = cs - np.where(csa != 0, 2.0 * su1 * su2 / np.where(csa != 0, csa, 1.0), 0.0)
        usq = csa * (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
        a_ = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
        b_ = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
        d_sig = b_ * ss * (c2m + b_ / 4 * (cs * (-1 + 2 * c2m * c2m)
                                          - b_ / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
        dist = WGS84_B * a_ * (sig - d_sig)
    return np.where(ss == 0, 0.0, dist)


# Ship this module's code with the function itself, so executors need no
# installed copy of the package to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(DoubleType())
def _geodesic_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    out = vincenty_m(lat1.to_numpy(float, na_value=np.nan), lon1.to_numpy(float, na_value=np.nan),
                     lat2.to_numpy(float, na_value=np.nan), lon2.to_numpy(float, na_value=np.nan))
    missing = lat1.isna() | lon1.isna() | lat2.isna() | lon2.isna()
    return pd.Series(out).where(~missing.to_numpy(), None)


def geodesic_m(lat1, lon1, lat2, lon2) -> Column:
    """Metres on the WGS84 ellipsoid between two positions; NULL in, NULL out.

    Vincenty's inverse needs an iteration whose length depends on the pair,
    which column expressions cannot express without repeating work, so it
    runs as a vectorised NumPy function over Arrow batches inside the tasks.
    """
    return _geodesic_udf(*[_col(x).cast("double") for x in (lat1, lon1, lat2, lon2)])


def with_geodesic_m(df: DataFrame, lat1, lon1, lat2, lon2, out: str) -> DataFrame:
    """Add ``out`` = ``geodesic_m`` of the two positions."""
    return df.withColumn(out, geodesic_m(lat1, lon1, lat2, lon2))


def path_aggregate(calls: DataFrame, key: list[str], order: str, lat: str, lon: str,
                   length_col: str | None = None) -> DataFrame:
    """One row per ``key`` group: ``geom``, its points sorted by ``order``.

    With ``length_col`` also the path length in metres: the sum of geodesic
    legs between consecutive points (0 for one point; a repeated point adds
    0). Legs are computed on rows with ``lag`` and summed by the same
    grouping, so the window and the aggregate share one shuffle.
    """
    pts = F.struct(F.col(order).alias("_o"), F.col(lon).alias("lon"), F.col(lat).alias("lat"))
    if length_col is None:
        agg = calls.groupBy(*key).agg(F.array_sort(F.collect_list(pts)).alias("_pts"))
    else:
        w = Window.partitionBy(*key).orderBy(F.col(order), F.col(lon), F.col(lat))
        legs = calls.withColumns({"_la1": F.lag(lat).over(w), "_lo1": F.lag(lon).over(w)})
        legs = with_geodesic_m(legs, "_la1", "_lo1", lat, lon, "_leg")
        agg = legs.groupBy(*key).agg(F.array_sort(F.collect_list(pts)).alias("_pts"),
                                     F.coalesce(F.sum("_leg"), F.lit(0.0)).alias(length_col))
    geom = F.transform("_pts", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")))
    return agg.withColumn("geom", geom).drop("_pts")


# ------------------------------------------------------------------ GeoJSON
def point_geojson(lon, lat) -> Column:
    return F.to_json(F.struct(F.lit("Point").alias("type"),
                              F.array(_col(lon).cast("double"), _col(lat).cast("double")).alias("coordinates")))


def line_geojson(points) -> Column:
    return F.to_json(F.struct(
        F.lit("LineString").alias("type"),
        F.transform(_col(points), lambda p: F.array(p["lon"], p["lat"])).alias("coordinates")))
