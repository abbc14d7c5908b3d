"""Control reports over audit lines, ledgers and master files.

All are grouped aggregates with exact decimal sums. Spark aggregates
partially on each task before the shuffle, so a key holding a large share of
the rows (one busy document or account) reaches the exchange as one row per
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandlivre.functions.ids import id_to_string
from grandlivre.schema import TOTAL


def zero_total():
    return F.lit(0).cast(TOTAL)


def _sum(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), zero_total()).cast(TOTAL)


def balance_check(df: DataFrame, by: Sequence[str] = (), lines: bool = False) -> DataFrame:
    """Total ``Debit`` and ``Credit``, their difference and whether it is exactly zero.

    Without ``by`` the result is one row even for empty input (0, 0, 0, true).
    With ``by`` there is one row per group, nulls forming their own group.
    """
    aggs = ([F.count(F.lit(1)).alias("lines")] if lines else []) + [_sum("Debit").alias("debit"), _sum("Credit").alias("credit")]
    out = df.groupBy(*by).agg(*aggs)
    diff = (F.col("debit") - F.col("credit")).cast(TOTAL)
    return out.select(*by, *(["lines"] if lines else []), "debit", "credit", diff.alias("difference"), (diff == 0).alias("balanced"))


def balance_report(row) -> dict:
    """A balance row as a plain dict, for logging after a run."""
    return {k: row[k] for k in ("debit", "credit", "difference", "balanced")}


def document_balance(df: DataFrame) -> DataFrame:
    """Debit and credit per document number (``EcritureNum``)."""
    return balance_check(df, ["EcritureNum"], lines=True)


def journal_totals(df: DataFrame) -> DataFrame:
    """Debit and credit per journal code."""
    return balance_check(df, ["JournalCode"], lines=True)


def balance_by_company(df: DataFrame) -> DataFrame:
    """Debit and credit per company code."""
    return balance_check(df, ["company_code"], lines=True)


def trial_balance(df: DataFrame) -> DataFrame:
    """Per audit account: its name (smallest if several), line count, debit, credit and balance."""
    out = df.groupBy("CompteNum").agg(
        F.min("CompteLib").alias("CompteLib"),
        F.count(F.lit(1)).alias("lines"),
        _sum("Debit").alias("debit"),
        _sum("Credit").alias("credit"),
    )
    return out.withColumn("balance", (F.col("debit") - F.col("credit")).cast(TOTAL))


def unmapped_accounts(df: DataFrame, account: str = "gl_account") -> DataFrame:
    """Accounts (one trailing '.0' removed) of lines without a chart mapping, with counts and totals."""
    return (
        df.where(~F.col("account_mapped"))
        .groupBy(id_to_string(F.col(account)).alias("gl_account"))
        .agg(F.count(F.lit(1)).alias("lines"), _sum("Debit").alias("debit"), _sum("Credit").alias("credit"))
    )


def unmatched_offsets(df: DataFrame, vendors_table: DataFrame) -> DataFrame:
    """Offset accounts (one trailing '.0' removed) that name no vendor, with counts and signed totals.

    ``vendors_table`` is the reduced vendor map with ``_vend_key`` and
    ``_vend_name``; a key whose winning name is null counts as unmatched.
    """
    offsets = df.where(F.col("offset_account").isNotNull()).groupBy(id_to_string(F.col("offset_account")).alias("offset_account"))
    totals = offsets.agg(F.count(F.lit(1)).alias("lines"), _sum("amount").alias("amount"))
    named = vendors_table.where(F.col("_vend_name").isNotNull()).select("_vend_key")
    return totals.join(named, F.col("offset_account") == F.col("_vend_key"), "left_anti")


def dropped_lines(posted: DataFrame, flagged_parked: DataFrame) -> DataFrame:
    """Input lines that do not reach the audit file, with the reason.

    ``flagged_parked`` carries ``_doc_posted`` (see
    :func:`grandlivre.operators.ledger.flag_posted_documents`). A parked line of
    a posted document is ``posted_document``; any other line without an amount
    is ``no_amount``.
    """
    cols = ["line_id", "doc_number", "amount"]
    p = posted.where(F.col("amount").isNull()).select(F.lit("posted").alias("source"), F.lit("no_amount").alias("reason"), *cols)
    q = flagged_parked.where(F.col("_doc_posted") | F.col("amount").isNull()).select(
        F.lit("parked").alias("source"),
        F.when(F.col("_doc_posted"), "posted_document").otherwise("no_amount").alias("reason"),
        *cols,
    )
    return p.unionByName(q).select("source", "line_id", "reason", "doc_number", "amount")


def key_conflicts(df: DataFrame, table: str, key: Column, values: Sequence[str], order: str = "row_no") -> DataFrame:
    """Keys occurring in two or more rows: row count, winning ``order`` and whether the values differ."""
    keyed = df.select(key.alias("key_value"), F.struct(*[F.col(v) for v in values]).alias("_vals"), F.col(order))
    return (
        keyed.groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("rows"), F.max(order).alias("winner_row_no"), F.count_distinct("_vals").alias("_variants"))
        .where(F.col("rows") >= 2)
        .select(F.lit(table).alias("map_table"), "key_value", "rows", "winner_row_no", (F.col("_variants") > 1).alias("differ"))
    )


def mapping_conflicts(accounts: DataFrame, vendors: DataFrame, journals: DataFrame, headers: DataFrame) -> DataFrame:
    """Repeated keys of the four master files, which row wins and whether the rows disagree."""
    parts = [
        key_conflicts(accounts, "account_map", id_to_string(F.col("gl_account")), ["target_prefix", "target_label"]),
        key_conflicts(vendors, "vendor_map", id_to_string(F.col("vendor_no")), ["vendor_name"]),
        key_conflicts(journals, "journal_map", F.col("journal_code"), ["journal_label"]),
        key_conflicts(headers, "header_map", F.col("header_text"), ["journal_label"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pending_parked_documents(unposted: DataFrame) -> DataFrame:
    """Per parked document not yet posted: lines, lines without amount, debit, credit, balance and posting dates."""
    a = F.col("amount")
    out = unposted.groupBy("doc_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(a.isNull()).alias("no_amount"),
        _sum(F.when(a > 0, a)).alias("debit"),
        _sum(F.when(a < 0, -a)).alias("credit"),
        F.min("posting_date").alias("first_posting"),
        F.max("posting_date").alias("last_posting"),
    )
    return out.select("doc_number", "lines", "no_amount", "debit", "credit", (F.col("debit") == F.col("credit")).alias("balanced"), "first_posting", "last_posting")


def lettering_check(lines: DataFrame) -> DataFrame:
    """Per lettering code (``assignment``), whether its lines net to zero and how many items are open.

    Lines without a code form one group and are all open; so are the lines of a
    code that is not balanced. Lines without an amount don't count.
    """
    amount = F.col("amount")
    totals = lines.where(amount.isNotNull()).groupBy(F.col("assignment").alias("EcritureLet")).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum(F.when(amount > 0, amount)).alias("debit"),
        _sum(F.when(amount < 0, -amount)).alias("credit"),
    )
    difference = (F.col("debit") - F.col("credit")).cast(TOTAL)
    still_open = F.col("EcritureLet").isNull() | (difference != 0)
    return totals.select("*", difference.alias("difference"), (difference == 0).alias("balanced"), F.when(still_open, F.col("lines")).otherwise(0).alias("open_items"))


def open_items(lines: DataFrame, checked: DataFrame) -> DataFrame:
    """The lines that :func:`lettering_check` counts as open.

    Lines without a code, often half of a ledger, get keys of their own that match nothing,
    so that the join spreads them over its tasks.
    """
    closed = checked.where(F.col("open_items") == 0).select(F.concat(F.lit("="), "EcritureLet").alias("_closed"))
    code = F.coalesce(F.concat(F.lit("="), "assignment"), F.xxhash64(*lines.columns).cast("string"))
    return lines.where(F.col("amount").isNotNull()).withColumn("_code", code).join(closed, F.col("_code") == F.col("_closed"), "left_anti").drop("_code")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Sets of lines that agree in everything but ``line_id``, with the amount counted too often."""
    same = [c for c in lines.columns if c != "line_id"]
    sets = lines.where(F.col("amount").isNotNull()).groupBy(*same).agg(F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("copies"))
    excess = (F.col("amount") * (F.col("copies") - 1)).cast(TOTAL)
    return sets.where(F.col("copies") > 1).select("source", "line_id", "copies", "doc_number", "amount", excess.alias("excess"))


def vat_reconciliation(posted: DataFrame, line_tax: DataFrame, tax_codes: DataFrame) -> DataFrame:
    """Per VAT account and month, the VAT posted and the VAT that the lines' tax codes imply.

    Of repeated tax codes the highest ``row_no`` counts. Implied VAT is rounded
    to cents line by line and belongs to the code's account, wherever the line
    was posted. Tax codes are a short configuration table.
    """
    from grandlivre.operators.lookups import mapping_table, sized_broadcast

    codes = mapping_table(tax_codes, "tax_code", ["vat_account", "rate"]).where(F.col("vat_account").isNotNull())
    codes = codes.select(F.col("tax_code").alias("_code"), id_to_string(F.col("vat_account")).alias("vat_account"), "rate")
    lines = posted.where(F.col("amount").isNotNull()).select("line_id", id_to_string(F.col("gl_account")).alias("_account"), F.date_format("posting_date", "yyyy-MM").alias("period"), "amount")
    accounts = sized_broadcast(codes.select("vat_account").distinct())
    booked = lines.join(accounts, lines["_account"] == accounts["vat_account"]).select("vat_account", "period", "amount", zero_total().alias("implied"))
    taxed = line_tax.select("line_id", "tax_code", "tax_base").join(sized_broadcast(codes), F.col("tax_code") == F.col("_code"))
    vat = F.round(F.col("tax_base") * F.col("rate") / 100, 2).cast(TOTAL)
    implied = taxed.where(vat.isNotNull()).select("line_id", "vat_account", vat.alias("implied")).join(lines.select("line_id", "period"), "line_id")
    both = booked.unionByName(implied.select("vat_account", "period", zero_total().alias("amount"), "implied"))
    totals = both.groupBy("vat_account", "period").agg(_sum("amount").alias("posted_vat"), _sum("implied").alias("implied_vat"))
    difference = (F.col("posted_vat") - F.col("implied_vat")).cast(TOTAL)
    return totals.select("*", difference.alias("difference"), (difference == 0).alias("reconciled"))
