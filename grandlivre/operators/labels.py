"""Default fills, numeric repairs and prefix rules for the audit labels.

Each operator is a projection built from native Spark expressions. The
defaults leave a null part out together with its separator, so a missing
journal label or date never prints as a placeholder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandlivre.functions.dates import format_compact
from grandlivre.functions.text import is_numeric

# Label given to invoice batch lines by the MB/MK prefix rule.
INVOICE_LABEL = "FACTURE COUPA"
# Prefix of the depreciation label, followed directly by the account name.
DEPRECIATION_LABEL = "DEPRECIATION DE"
# Separator between journal label and vendor in a default line text.
VENDOR_JOINER = " de "


def journal_label_default(df: DataFrame) -> DataFrame:
    """A null ``JournalLib`` becomes ``JournalCode``; blank labels stay."""
    return df.withColumn("JournalLib", F.coalesce(F.col("JournalLib"), F.col("JournalCode")))


def entry_label_default(df: DataFrame) -> DataFrame:
    """A null ``EcritureLib`` becomes ``JournalLib de vendor``, or ``JournalLib`` + number without a vendor."""
    j, v = F.col("JournalLib"), F.col("CompAuxLib")
    default = F.when(v.isNotNull(), F.concat_ws(VENDOR_JOINER, j, v)).otherwise(F.concat_ws("", j, F.col("EcritureNum")))
    return df.withColumn("EcritureLib", F.coalesce(F.col("EcritureLib"), default))


def piece_ref_default(df: DataFrame) -> DataFrame:
    """A null ``PieceRef`` becomes ``JournalLib``, a space and the piece date as yyyyMMdd."""
    default = F.concat_ws(" ", F.col("JournalLib"), format_compact("PieceDate"))
    return df.withColumn("PieceRef", F.coalesce(F.col("PieceRef"), default))


def piece_ref_fallback(df: DataFrame) -> DataFrame:
    """A null ``PieceRef`` becomes ``JournalLib``."""
    return df.withColumn("PieceRef", F.coalesce(F.col("PieceRef"), F.col("JournalLib")))


def numeric_journal_repair(df: DataFrame) -> DataFrame:
    """An all-numeric ``JournalLib`` becomes ``JournalCode``."""
    j = F.col("JournalLib")
    return df.withColumn("JournalLib", F.when(is_numeric(j), F.col("JournalCode")).otherwise(j))


def numeric_entry_repair(df: DataFrame, with_number: bool) -> DataFrame:
    """An all-numeric ``EcritureLib`` becomes ``JournalLib``, null included.

    With ``with_number`` it is ``JournalLib`` followed by ``EcritureNum``, null parts left out.
    """
    e = F.col("EcritureLib")
    label = F.concat_ws("", "JournalLib", "EcritureNum") if with_number else F.col("JournalLib")
    return df.withColumn("EcritureLib", F.when(is_numeric(e), label).otherwise(e))


def prefix_rule(df: DataFrame, prefixes: Sequence[str], value) -> DataFrame:
    """``EcritureLib`` starting with any of ``prefixes`` (case-sensitive) becomes ``value``."""
    e = F.col("EcritureLib")
    hit = F.lit(False)
    for p in prefixes:
        hit = hit | F.startswith(e, F.lit(p))
    return df.withColumn("EcritureLib", F.when(hit, value).otherwise(e))


def journal_prefix_rule(df: DataFrame, prefix: str = "5") -> DataFrame:
    """A line text starting with ``prefix`` becomes the journal label."""
    return prefix_rule(df, [prefix], F.col("JournalLib"))


def invoice_prefix_rule(df: DataFrame, prefixes: Sequence[str] = ("MB", "MK"), label: str = INVOICE_LABEL) -> DataFrame:
    """A line text starting with an invoice batch code becomes the invoice label."""
    return prefix_rule(df, prefixes, F.lit(label))


def depreciation_prefix_rule(df: DataFrame, prefix: str = "AF", label: str = DEPRECIATION_LABEL) -> DataFrame:
    """A line text starting with ``prefix`` becomes ``label`` followed directly by the account name."""
    return prefix_rule(df, [prefix], F.concat_ws("", F.lit(label), F.col("CompteLib")))


def prefix_label_rules(df: DataFrame) -> DataFrame:
    """The three prefix rules in order: '5' → journal label, 'MB'/'MK' → invoice, 'AF' → depreciation."""
    return depreciation_prefix_rule(invoice_prefix_rule(journal_prefix_rule(df)))


def map_labels(df: DataFrame, fn, cols: Sequence[str]) -> DataFrame:
    """Apply a ``Column -> Column`` function to each of ``cols`` in one projection."""
    return df.withColumns({c: fn(F.col(c)) for c in cols})
