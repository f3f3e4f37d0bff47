"""Lenient month and date parsing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month(c) -> Column:
    """Trimmed ``YYYY-MM`` (first of the month) or ``YYYY-MM-DD``; anything else NULL."""
    s = F.trim(_col(c))
    ym = F.try_to_timestamp(F.concat(s, F.lit("-01")), F.lit("yyyy-MM-dd"))
    ymd = F.try_to_timestamp(s, F.lit("yyyy-MM-dd"))
    return (F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}$"), ym)
            .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), ymd)).cast("date")


def parse_iso_timestamp(c) -> Column:
    """ISO date or date-time text (UTC) to a timestamp; anything else NULL."""
    s = F.trim(_col(c))
    date_only = F.concat(s, F.lit("T00:00:00Z")).try_cast("timestamp")
    s = F.regexp_replace(s, r"([T ][0-9]{2}:[0-9]{2})(Z|[+-]|$)", "$1:00$2")  # a zone needs seconds before it
    has_offset = s.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    generic = F.when(has_offset, s).otherwise(F.concat(s, F.lit("Z"))).try_cast("timestamp")
    return (F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), date_only)
            .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"), generic))


def try_gtfs_date(c) -> Column:
    """GTFS ``YYYYMMDD`` as a date; anything else NULL."""
    s = F.trim(_col(c))
    return F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_timestamp(s, F.lit("yyyyMMdd"))).cast("date")


def parse_gtfs_date(c) -> Column:
    """GTFS ``YYYYMMDD`` as a date; NULL stays NULL, a malformed value fails the job."""
    s = _col(c)
    parsed = try_gtfs_date(s)
    return (F.when(s.isNull(), F.lit(None).cast("date"))
             .when(parsed.isNotNull(), parsed)
             .otherwise(F.raise_error(F.concat(F.lit("not a YYYYMMDD date: "), s)).cast("date")))


def service_seconds(c) -> Column:
    """``H:MM:SS`` as seconds from midnight (hours may pass 24); anything else NULL."""
    s = _col(c)
    part = [F.regexp_extract(s, r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$", i).try_cast("long") for i in (1, 2, 3)]
    return part[0] * 3600 + part[1] * 60 + part[2]
