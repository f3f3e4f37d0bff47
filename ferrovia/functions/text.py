"""Place-name normalisation and the search-text matching rule."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accented Latin letters and their plain forms, used to strip accents from
# department and region names before comparing them.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝŸàáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
PLAIN = "AAAAAACEEEEIIIINOOOOOUUUUYYaaaaaaceeeeiiiinooooouuuuyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_place_name(c) -> Column:
    """NULL to '', upper-case, no accents, '-' and "'" as spaces, single spaces, trimmed."""
    s = F.coalesce(_col(c), F.lit(""))
    s = F.translate(s, ACCENTED, PLAIN)
    s = F.upper(F.regexp_replace(s, r"\p{M}", ""))
    s = F.regexp_replace(s, "[-']", " ")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.trim(s)


def contains_text(name, text) -> Column:
    """The search rule: ``name`` contains ``text`` ignoring letter case.

    ``%`` in the text stands for any run of characters and ``_`` for any one
    character; accents must match exactly.
    """
    escaped = F.replace(_col(text), F.lit("\\"), F.lit("\\\\"))  # a backslash stands for itself
    return F.ilike(_col(name), F.concat(F.lit("%"), escaped, F.lit("%")))
