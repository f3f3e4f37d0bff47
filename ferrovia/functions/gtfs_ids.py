"""Identifiers packed inside GTFS ids."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Trip ids carry "_<prefix>:<code>:" (for example "..._F:OUI:2026-05-28").
TRIP_MODE_PATTERN = r"_([A-Za-z]):([A-Za-z]+):"
# Platform ids carry the brand: "StopPoint:OCE<brand>-<uic>".
PLATFORM_BRAND_PATTERN = r"^StopPoint:OCE(.*)-[0-9]+$"
# A UIC station code is a run of 8 digits.
UIC_PATTERN = r"([0-9]{8})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _capture(c, pattern: str, group: int) -> Column:
    s = _col(c)
    return F.when(s.rlike(pattern), F.regexp_extract(s, pattern, group))


def trip_prefix(trip_id) -> Column:
    return _capture(trip_id, TRIP_MODE_PATTERN, 1)


def trip_code(trip_id) -> Column:
    return _capture(trip_id, TRIP_MODE_PATTERN, 2)


def platform_brand(stop_id) -> Column:
    return _capture(stop_id, PLATFORM_BRAND_PATTERN, 1)


def first_uic(c) -> Column:
    """First run of 8 consecutive digits, NULL when there is none."""
    return _capture(c, UIC_PATTERN, 1)


def emission_mode(prefix, code) -> Column:
    """Emission mode of a parsed trip: coach for prefix R, else by the code."""
    p, c = _col(prefix), _col(code)
    return (F.when(p == "R", F.lit("autocar"))
            .when(c.isin("OUI", "OGO", "LYR"), F.lit("tgv"))
            .when(c.isin("IC", "ICN", "ICE"), F.lit("intercites"))
            .otherwise(F.lit("ter")))


def is_approximate_mode(prefix, code) -> Column:
    return (_col(prefix) == "F") & _col(code).isin("ICE", "TT", "TRN", "NAV")
