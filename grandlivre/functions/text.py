"""Column functions for cleaning labels.

All are built-in Spark expressions (JVM-side, inside whole-stage codegen).
Regular expressions use Java syntax; ``(?U)`` makes ``\\s`` and ``\\d`` follow
Unicode, and ``\\z`` anchors at the true end of the text.
"""

from __future__ import annotations

import sys
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=1)
def numeric_class() -> str:
    """A Java regex character class of every character Python's ``str.isnumeric`` accepts.

    That is Unicode Numeric_Type Decimal, Digit or Numeric, which includes CJK
    numerals such as '二' that ``\\p{N}`` misses. The class is generated from the
    Unicode database as code point ranges.
    """
    ranges: list[tuple[int, int]] = []
    start = prev = None
    for cp in range(sys.maxunicode + 1):
        if chr(cp).isnumeric():
            if start is None:
                start = prev = cp
            elif cp == prev + 1:
                prev = cp
            else:
                ranges.append((start, prev))
                start = prev = cp
    ranges.append((start, prev))
    parts = [f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges]
    return "[" + "".join(parts) + "]"


def is_numeric(c: Column | str) -> Column:
    """True when the text is non-empty and every character is numeric (``str.isnumeric``).

    ASCII characters are decided by themselves: the class of all numerals has
    over a hundred ranges, which the regex engine tries one after the other.
    """
    return _c(c).rlike("^(?=[0-9]|[^\\x00-\\x7F])[0-9]*+(?:\\z|(?=[^\\x00-\\x7F])" + numeric_class() + "+\\z)")


# Missing-value placeholders left by upstream exports, deleted in this order.
PLACEHOLDERS = [" NaT ", " NAN ", " nan ", " nannan "]


def placeholder_scrub(c: Column | str, placeholders: list[str] = PLACEHOLDERS) -> Column:
    """Delete each placeholder, with its surrounding spaces, in order (neighbours fuse)."""
    out = _c(c)
    for p in placeholders:
        out = F.replace(out, F.lit(p), F.lit(""))
    return out


def collapse_spaces(c: Column | str) -> Column:
    """Turn every run of two or more U+0020 spaces into one space."""
    return F.regexp_replace(_c(c), " {2,}", " ")


def strip_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_c(c), chars, "")


def strip_leading_digits(c: Column | str, fill: str = "") -> Column:
    """Replace the leading run of Unicode decimal digits by ``fill``."""
    return F.regexp_replace(_c(c), "^\\p{Nd}+", fill)


# Every character with Unicode's White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def strip_leading_space(c: Column | str) -> Column:
    """Delete the leading run of Unicode whitespace."""
    return F.ltrim(_c(c), F.lit(WHITE_SPACE))


def strip_leading_nonword(c: Column | str) -> Column:
    """Delete the leading run of characters that are neither '_' nor letters or numerals."""
    return F.regexp_replace(_c(c), "^(?![0-9A-Za-z_])[^_\\p{L}" + numeric_class()[1:-1] + "]+", "")


def strip_leading(c: Column | str) -> Column:
    """Leading digits, then leading whitespace, then leading punctuation; one pass each.

    The three runs follow each other, so one expression finds them all.
    """
    nonword = "(?![0-9A-Za-z_])[^_\\p{L}" + numeric_class()[1:-1] + "]++"
    return F.regexp_replace(_c(c), "^(?![A-Za-z_])\\p{Nd}*+(?U:\\s*+)(?:" + nonword + ")?+", "")


def upper_full(c: Column | str) -> Column:
    """Upper-case with full Unicode case mapping ('ß' gives 'SS')."""
    return F.upper(_c(c))


# Precomposed upper-case accented letters folded to plain letters, and their plain forms.
ACCENTS_FROM = "ÉÔÀÈÛ"
ACCENTS_TO = "EOAEU"


def accent_fold(c: Column | str, source: str = ACCENTS_FROM, target: str = ACCENTS_TO) -> Column:
    """Map each character of ``source`` to the one at the same place in ``target``."""
    return F.translate(_c(c), source, target)


def charset_whitelist(c: Column | str) -> Column:
    """Delete everything but ASCII letters, digits, '-' and Unicode whitespace."""
    return F.regexp_replace(_c(c), "(?U)[^A-Za-z0-9\\s-]+", "")


# Cells holding only an ampersand, bare or spaced, and their replacement.
AMPERSAND_CELLS = ["&", " & "]
AMPERSAND_REPLACEMENT = " ET "


def cell_replace(c: Column | str, cells: list[str] = AMPERSAND_CELLS, replacement: str = AMPERSAND_REPLACEMENT) -> Column:
    """Replace a cell that equals one of ``cells`` exactly; substrings are untouched."""
    col = _c(c)
    return F.when(col.isin(cells), F.lit(replacement)).otherwise(col)
