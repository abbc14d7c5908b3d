"""Row-level ledger operators: combining extracts, projecting to audit fields,
splitting amounts, opening lines and the fiscal-year window.

Every function is a narrow transformation (no shuffle) except
:func:`unposted_items` / :func:`combine_ledgers`, which join parked lines to the
distinct posted document numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandlivre.functions.ids import id_to_string
from grandlivre.operators.lookups import map_accounts
from grandlivre.schema import AUDIT_COLUMNS, MONEY

POSTED = "posted"
PARKED = "parked"
OPENING = "opening"


def zero():
    return F.lit(0).cast(MONEY)


def posted_documents(posted: DataFrame) -> DataFrame:
    """Distinct posted document numbers (null included as one key).

    ``distinct`` aggregates map-side first, so a document holding a large share
    of all lines is reduced to one row per task before the shuffle.
    """
    return posted.select(F.col("doc_number").alias("_posted_doc")).distinct()


def flag_posted_documents(parked: DataFrame, posted: DataFrame) -> DataFrame:
    """Parked lines with ``_doc_posted``: true when their document number (null equal to null) is posted.

    One left join against the distinct posted numbers. The planner broadcasts
    the key set when it is small and adaptive execution splits a skewed
    parked document otherwise.
    """
    docs = posted_documents(posted).withColumn("_doc_posted", F.lit(True))
    joined = parked.join(docs, parked["doc_number"].eqNullSafe(docs["_posted_doc"]), "left")
    return joined.withColumn("_doc_posted", F.coalesce(F.col("_doc_posted"), F.lit(False))).drop("_posted_doc")


def unposted_items(parked: DataFrame, posted: DataFrame) -> DataFrame:
    """Parked lines whose document number is not a posted one; null matches null.

    Whole documents go or stay; repeated parked lines are kept.
    """
    docs = posted_documents(posted)
    return parked.join(docs, parked["doc_number"].eqNullSafe(docs["_posted_doc"]), "left_anti")


def combine_ledgers(posted: DataFrame, parked: DataFrame) -> DataFrame:
    """Bag union of posted lines and unposted parked lines, with a ``source`` column."""
    kept = unposted_items(parked, posted)
    return posted.withColumn("source", F.lit(POSTED)).unionByName(kept.withColumn("source", F.lit(PARKED)), allowMissingColumns=True)


# Export column -> audit field, as the audit file names them.
ENTRY_FIELDS = {
    "JournalCode": "doc_type",
    "JournalLib": "header_text",
    "EcritureNum": "doc_number",
    "EcritureDate": "posting_date",
    "CompteNum": "gl_account",
    "CompteLib": "gl_account",
    "CompAuxLib": "offset_account",
    "PieceRef": "reference",
    "PieceDate": "doc_date",
    "EcritureLib": "item_text",
    "amount": "amount",
    "ValidDate": "entry_date",
}


def project_entries(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename ledger columns to audit fields and add blank lettering and currency fields.

    Values are copied unchanged. ``keep`` names extra input columns carried
    along (for instance ``source`` or ``company_code``); ``line_id`` always is.
    """
    carried = [c for c in ("source",) + tuple(keep) if c in df.columns and c != "line_id"]
    return df.select(
        *carried,
        "line_id",
        *[F.col(src).alias(dst) for dst, src in ENTRY_FIELDS.items()],
        F.lit("").alias("EcritureLet"),
        F.lit(None).cast("date").alias("DateLet"),
        F.lit("").alias("MontantDevise"),
        F.lit("").alias("Idevise"),
    )


def lettering_fields(df: DataFrame, assignment: str = "assignment", entry_date: str = "ValidDate") -> DataFrame:
    """``EcritureLet`` is the assignment; ``DateLet`` the entry date where an assignment exists."""
    return df.withColumns(
        {
            "EcritureLet": F.col(assignment),
            "DateLet": F.when(F.col(assignment).isNotNull(), F.col(entry_date)),
        }
    )


def drop_null_amounts(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Drop lines without an amount; zero amounts stay."""
    return df.where(F.col(amount).isNotNull())


def debit_credit_split(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Positive amounts to ``Debit``, negative ones to ``Credit`` (still signed), other side 0."""
    a = F.col(amount)
    return df.withColumns(
        {
            "Debit": F.when(a > 0, a).otherwise(zero()).cast(MONEY),
            "Credit": F.when(a < 0, a).otherwise(zero()).cast(MONEY),
        }
    )


def credit_abs(df: DataFrame) -> DataFrame:
    """Make ``Credit`` non-negative."""
    return df.withColumn("Credit", F.abs(F.col("Credit")).cast(MONEY))


def opening_entries(
    balances: DataFrame,
    accounts: DataFrame,
    date: dt.date,
    code: str = "AN",
    label: str = "A NOVEAU",
    number: str = "AN000001",
) -> DataFrame:
    """One opening audit line per carried balance that is not null; nothing is summed.

    Journal, label, number and date are constants; the account is mapped like
    ledger accounts; Debit and Credit are both non-negative. Labels are not
    cleaned. Returns the 18 audit columns plus ``account_mapped``.
    """
    day = F.lit(date).cast("date")
    b = F.col("balance")
    lines = balances.where(b.isNotNull()).select(
        F.lit(code).alias("JournalCode"),
        F.lit(label).alias("JournalLib"),
        F.lit(number).alias("EcritureNum"),
        day.alias("EcritureDate"),
        F.col("gl_account").alias("CompteNum"),
        F.lit(None).cast("string").alias("CompAuxNum"),
        F.lit("").alias("CompAuxLib"),
        F.lit("").alias("PieceRef"),
        day.alias("PieceDate"),
        F.lit("").alias("EcritureLib"),
        F.when(b > 0, b).otherwise(zero()).cast(MONEY).alias("Debit"),
        F.abs(F.when(b < 0, b).otherwise(zero())).cast(MONEY).alias("Credit"),
        F.lit("").alias("EcritureLet"),
        F.lit(None).cast("date").alias("DateLet"),
        day.alias("ValidDate"),
        F.lit("").alias("MontantDevise"),
        F.lit("").alias("Idevise"),
    )
    return map_accounts(lines, accounts, "CompteNum").select(*AUDIT_COLUMNS, "account_mapped")


def fiscal_year_bounds(year: int, start_month: int = 10) -> tuple[dt.date, dt.date]:
    """First day of fiscal year ``year`` and the first day after it.

    A year named ``Y`` ends in calendar year ``Y``: with an October start,
    fiscal 2019 runs from 2018-10-01 to 2019-09-30.
    """
    first = dt.date(year - 1 if start_month > 1 else year, start_month, 1)
    return first, dt.date(first.year + 1, first.month, 1)


def fiscal_year_filter(df: DataFrame, year: int, start_month: int = 10, date_col: str = "EcritureDate") -> DataFrame:
    """Lines whose date lies in the fiscal year; null dates are dropped.

    A plain range on the date column, so the scan can skip row groups.
    """
    first, after = fiscal_year_bounds(year, start_month)
    d = F.col(date_col)
    return df.where((d >= F.lit(first)) & (d < F.lit(after)))


def fiscal_year(date: Column | str, start_month: int = 10) -> Column:
    """The fiscal year a date falls in (the calendar year it ends in); null for a null date."""
    d = F.col(date) if isinstance(date, str) else date
    if start_month == 1:
        return F.year(d)
    return (F.year(d) + F.when(F.month(d) >= start_month, 1).otherwise(0)).cast("int")


def audit_layout(df: DataFrame) -> DataFrame:
    """Exactly the 18 audit columns in their fixed order."""
    return df.select(*AUDIT_COLUMNS)


def prepend_opening(opening: DataFrame, entries: DataFrame) -> DataFrame:
    """Opening lines (rank 0, source 'opening', no line id) ahead of ledger lines (rank 1)."""
    first = opening.select(
        F.lit(OPENING).alias("source"), F.lit(None).cast("bigint").alias("line_id"), F.lit(0).alias("rank"), *AUDIT_COLUMNS
    )
    rest = entries.select("source", "line_id", F.lit(1).alias("rank"), *AUDIT_COLUMNS)
    return first.unionByName(rest)


def account_key(c: Column | str = "gl_account") -> Column:
    """The account as looked up: one trailing '.0' removed."""
    return id_to_string(c)
