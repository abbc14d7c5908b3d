"""Column names, types and up-front validation of input tables.

The audit file has a fixed 18-column layout; every job ends with it. Inputs
are checked for the columns a job reads before any row is touched, so a
misnamed export fails fast with the missing names instead of deep inside a
plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)

# The 18 columns of the audit file, in their written order, with their types.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("JournalCode", T.StringType()),
        T.StructField("JournalLib", T.StringType()),
        T.StructField("EcritureNum", T.StringType()),
        T.StructField("EcritureDate", T.DateType()),
        T.StructField("CompteNum", T.StringType()),
        T.StructField("CompteLib", T.StringType()),
        T.StructField("CompAuxNum", T.StringType()),
        T.StructField("CompAuxLib", T.StringType()),
        T.StructField("PieceRef", T.StringType()),
        T.StructField("PieceDate", T.DateType()),
        T.StructField("EcritureLib", T.StringType()),
        T.StructField("Debit", MONEY),
        T.StructField("Credit", MONEY),
        T.StructField("EcritureLet", T.StringType()),
        T.StructField("DateLet", T.DateType()),
        T.StructField("ValidDate", T.DateType()),
        T.StructField("MontantDevise", T.StringType()),
        T.StructField("Idevise", T.StringType()),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]
AUDIT_STRING_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
AUDIT_DATE_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields if isinstance(f.dataType, T.DateType)]

# The three free-text labels that translation and cleaning work on.
LABELS = ["EcritureLib", "JournalLib", "PieceRef"]

# Ledger extract columns (posted and parked items share them).
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("company_code", T.StringType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("header_text", T.StringType()),
        T.StructField("doc_number", T.StringType()),
        T.StructField("posting_date", T.DateType()),
        T.StructField("gl_account", T.StringType()),
        T.StructField("offset_account", T.StringType()),
        T.StructField("reference", T.StringType()),
        T.StructField("item_text", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("doc_currency", T.StringType()),
        T.StructField("amount_doc_currency", MONEY),
        T.StructField("local_currency", T.StringType()),
        T.StructField("local_currency_2", T.StringType()),
        T.StructField("amount_local_2", MONEY),
        T.StructField("doc_date", T.DateType()),
        T.StructField("entry_date", T.DateType()),
        T.StructField("assignment", T.StringType()),
    ]
)

# Columns each job reads from each input table.
LEDGER_REQUIRED = [
    "line_id",
    "doc_type",
    "header_text",
    "doc_number",
    "posting_date",
    "gl_account",
    "offset_account",
    "reference",
    "item_text",
    "amount",
    "doc_date",
    "entry_date",
]
REQUIRED = {
    "ledger_posted": LEDGER_REQUIRED,
    "ledger_parked": LEDGER_REQUIRED,
    "carry_forward": ["gl_account", "balance"],
    "account_map": ["gl_account", "target_prefix", "target_label", "row_no"],
    "vendor_map": ["vendor_no", "vendor_name", "row_no"],
    "journal_map": ["journal_code", "journal_label", "row_no"],
    "header_map": ["header_text", "journal_label", "row_no"],
    "vendor_items": ["item_id", "company_code", "vendor_no", "doc_type", "doc_number", "invoice_no", "doc_date", "amount"],
    "label_rules": ["stage", "target_column", "seq", "pattern", "replacement", "is_regex", "rule_group"],
}


class MissingColumnsError(ValueError):
    """An input table lacks columns that a job reads."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> DataFrame:
    """Raise :class:`MissingColumnsError` naming every absent column; return ``df``.

    Only the schema is inspected, so no rows are read. Extra columns are ignored.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required column(s): {', '.join(missing)}")
    return df
