"""Check a written audit text file against the format rules auditors apply.

Works on the records of the file itself (:mod:`grandlivre.sources.audit_text`), so it
also finds what went wrong while writing, and files of other tools can be checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandlivre.schema import AUDIT_COLUMNS, TOTAL

#: Columns that may be empty: auxiliary account, lettering and foreign currency.
OPTIONAL = ("CompAuxNum", "CompAuxLib", "EcritureLet", "DateLet", "MontantDevise", "Idevise")


def breaches(records: DataFrame) -> DataFrame:
    """One row per breach: ``rule``, ``line_no``, ``field`` and ``EcritureNum``.

    * ``missing_field``: a mandatory column is empty or only white space.
    * ``date_order``: the entry is dated before its document, or validated before its date.
    * ``unbalanced_entry``: debits and credits of an entry number differ; no line or field.

    Dates and amounts that can't be read count as missing in the last two rules.
    """
    text = {c: F.when(F.col(c).rlike(r"(?U)\S"), F.col(c)) for c in AUDIT_COLUMNS}
    rows = records.select("line_no", *[e.alias(c) for c, e in text.items()])

    def day(c: str):
        return F.try_to_timestamp(F.col(c), F.lit("yyyy/MM/dd"))

    def broken(condition, rule: str, field: str):
        return F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(field).alias("field")))

    faults = [broken(F.col(c).isNull(), "missing_field", c) for c in AUDIT_COLUMNS if c not in OPTIONAL]
    faults.append(broken(day("EcritureDate") < day("PieceDate"), "date_order", "EcritureDate"))
    faults.append(broken(day("ValidDate") < day("EcritureDate"), "date_order", "ValidDate"))
    lines = rows.select("line_no", "EcritureNum", F.inline(F.array_compact(F.array(*faults)))).select("rule", "line_no", "field", "EcritureNum")

    difference = F.sum(F.coalesce(F.col("Debit").try_cast(TOTAL), F.lit(0)) - F.coalesce(F.col("Credit").try_cast(TOTAL), F.lit(0)))
    entries = rows.groupBy("EcritureNum").agg(difference.alias("difference")).where("difference != 0")
    unbalanced = entries.select(F.lit("unbalanced_entry").alias("rule"), F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("field"), "EcritureNum")
    return lines.unionByName(unbalanced)
