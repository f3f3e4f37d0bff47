"""Numeric coercion, station codes and the France bounding box.

Two families of casts exist on purpose:

* lenient ones (``to_number``, ``to_int_trunc``) turn junk into NULL (or a
  default), as the station and POI feeds need;
* strict ones (``strict_double``, ``strict_int``) fail the job on junk, as
  the typed timetable loads need: a bad value must stop the load, never be
  silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction) and an optional exponent. Rejects '1d', 'NaN', 'inf', '1.2.3'.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Mainland France and Corsica, inclusive bounds.
FRANCE_BOUNDS = {"lat_min": 41.0, "lat_max": 52.0, "lon_min": -5.5, "lon_max": 10.0}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c, decimal_comma: bool = True) -> Column:
    """Trimmed text to double; a decimal comma counts as a point; junk is NULL."""
    s = F.trim(_col(c).cast("string"))
    if decimal_comma:
        s = F.regexp_replace(s, ",", ".")
    return F.when(s.rlike(NUMBER_PATTERN), s.cast("double"))


def to_int_trunc(c, default=None, decimal_comma: bool = True) -> Column:
    """Number truncated toward zero to a long; junk or NULL gives ``default``."""
    n = to_number(c, decimal_comma)
    out = F.when(n.isNotNull(), n.cast("long"))
    if default is not None:
        out = F.coalesce(out, F.lit(default).cast("long"))
    return out


def strict_double(c, what: str = "value") -> Column:
    """Text to double; NULL stays NULL, anything that is not a number fails the job."""
    s = _col(c)
    return (F.when(s.isNull(), F.lit(None).cast("double"))
            .when(F.trim(s).rlike(NUMBER_PATTERN), F.trim(s).cast("double"))
            .otherwise(F.raise_error(F.concat(F.lit(f"not a number in {what}: "), s))
                       .cast("double")))


def strict_int(c, what: str = "value") -> Column:
    """Text to int; NULL stays NULL, a non-integer fails the job."""
    s = _col(c)
    return (F.when(s.isNull(), F.lit(None).cast("int"))
            .when(F.trim(s).rlike(INTEGER_PATTERN), F.trim(s).cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit(f"not an integer in {what}: "), s))
                       .cast("int")))


def pad_uic(c, trim: bool = False) -> Column:
    """Left-pad a UIC code with zeros to 8 characters when shorter; longer codes stay."""
    s = _col(c)
    if trim:
        s = F.trim(s)
    return F.when(F.length(s) < 8, F.lpad(s, 8, "0")).otherwise(s)


def normalize_trigram(c) -> Column:
    return F.upper(F.trim(_col(c)))


def within_bounds(lat, lon, bounds: dict | None = None) -> Column:
    """True when both coordinates are non-NULL and inside the box (inclusive)."""
    b = bounds or FRANCE_BOUNDS
    la, lo = _col(lat), _col(lon)
    return (la.isNotNull() & lo.isNotNull()
            & la.between(b["lat_min"], b["lat_max"])
            & lo.between(b["lon_min"], b["lon_max"]))


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, on the binary value (like NumPy)."""
    scale = 10.0 ** digits
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero on the decimal value (like SQL ``round``)."""
    return F.round(_col(c), digits)
