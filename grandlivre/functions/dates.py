"""Date parsing and rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPACT = "yyyyMMdd"
SLASHED = "yyyy/MM/dd"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text; invalid text (e.g. 30 February) gives null."""
    return F.try_to_timestamp(_c(c), F.lit("yyyy-MM-dd")).cast("date")


def parse_dmy_date(c: Column | str) -> Column:
    """Parse ``ddMMyyyy`` text strictly: an invalid date fails the job, whatever the ANSI setting."""
    text = _c(c)
    parsed = F.try_to_timestamp(text, F.lit("ddMMyyyy")).cast("date")
    failure = F.raise_error(F.concat(F.lit("invalid day-month-year date: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), failure).cast("date"))


def format_compact(c: Column | str) -> Column:
    """``yyyyMMdd``, as used in labels and workbooks."""
    return F.date_format(_c(c), COMPACT)


def format_slashed(c: Column | str) -> Column:
    """``yyyy/MM/dd``, as used in the delimited text file."""
    return F.date_format(_c(c), SLASHED)


def parse_dates(df: DataFrame, iso: str | None = None, dmy: str | None = None) -> DataFrame:
    """Add ``iso_date`` parsed leniently from column ``iso`` and ``dmy_date`` parsed strictly from ``dmy``.

    An impossible ISO date gives null; an impossible day-month-year text fails
    the job, since such a value means the export itself is corrupt.
    """
    out = {}
    if iso:
        out["iso_date"] = parse_iso_date(iso)
    if dmy:
        out["dmy_date"] = parse_dmy_date(dmy)
    return df.withColumns(out)
