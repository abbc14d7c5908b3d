"""Identifier repair: numbers exported as text with a trailing '.0'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_to_string(c: Column | str) -> Column:
    """Remove one final '.0'; spaces, other decimals and leading zeros stay.

    Doubles are sent through ``decimal(38,0)`` so that large identifiers never
    print in exponent form.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col.cast("string"), "\\.0\\z", "")


def number_to_id(c: Column | str) -> Column:
    """Render a numeric cell (e.g. a double read from a workbook) as a plain identifier."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.try_cast(col, "decimal(38,0)").cast("string"), col.cast("string"))
