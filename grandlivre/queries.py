"""Named jobs over a folder of input tables.

Each function takes a session and a folder holding ``ledger_posted``,
``ledger_parked``, ``carry_forward`` and the master files as
``<name>.parquet``, and returns a lazy DataFrame. They are the entry points a
scheduler or notebook calls; the operators they compose live in
:mod:`grandlivre.operators` and :mod:`grandlivre.plans`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandlivre.functions import dates as dts
from grandlivre.functions import text as tx
from grandlivre.functions.ids import id_to_string
from grandlivre.operators import checks as ck
from grandlivre.operators import glossary as gl
from grandlivre.operators import labels as lb
from grandlivre.operators import ledger as lg
from grandlivre.operators import lookups as lk
from grandlivre.operators import proposals as pp
from grandlivre.operators import results as rs
from grandlivre.operators import running as rn
from grandlivre.operators import subledger as sb
from grandlivre.operators import untranslated as ut
from grandlivre.operators import vendors as vd
from grandlivre.plans import audit as au
from grandlivre.schema import AUDIT_COLUMNS, LABELS
from grandlivre.sources.tables import read_inputs, read_table

# Source column of each label in a ledger extract.
LABEL_SOURCES = {"EcritureLib": "item_text", "JournalLib": "header_text", "PieceRef": "reference"}
DEFAULT_YEAR = 2019


def _posted(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "ledger_posted")


def _labels_from_posted(spark: SparkSession, d: str) -> DataFrame:
    return _posted(spark, d).select("line_id", *[F.col(s).alias(t) for t, s in LABEL_SOURCES.items()])


def _map_stage_journal(spark: SparkSession, d: str, extra_lookups: bool = False) -> DataFrame:
    """Posted lines projected to audit fields with the map-stage journal label."""
    inputs = read_inputs(spark, d)
    m = inputs.masters
    rows = lg.project_entries(inputs.posted)
    rows = lb.journal_label_default(rows)
    rows = lk.journal_header_lookup(rows, m.headers)
    return lk.journal_code_lookup(rows, m.journals)


def _core(spark: SparkSession, d: str) -> DataFrame:
    inputs = read_inputs(spark, d)
    return au.audit_lines_core(inputs.posted, inputs.parked, inputs.masters.accounts)


def _ctx_rows(spark: SparkSession, d: str):
    inputs = read_inputs(spark, d)
    return inputs, au.prepare(spark, inputs)


# Column functions over posted lines -------------------------------------------------


def upper_labels(spark: SparkSession, d: str) -> DataFrame:
    return lb.map_labels(_labels_from_posted(spark, d), tx.upper_full, LABELS)


def cell_replace(spark: SparkSession, d: str) -> DataFrame:
    posted = _posted(spark, d)
    strings = [f.name for f in posted.schema.fields if f.dataType.simpleString() == "string"]
    return posted.select("line_id", *[tx.cell_replace(c).alias(c) for c in strings])


def accent_fold(spark: SparkSession, d: str) -> DataFrame:
    return lb.map_labels(upper_labels(spark, d), tx.accent_fold, LABELS)


def charset_whitelist(spark: SparkSession, d: str) -> DataFrame:
    return lb.map_labels(accent_fold(spark, d), tx.charset_whitelist, LABELS)


def placeholder_scrub(spark: SparkSession, d: str) -> DataFrame:
    return lb.map_labels(_labels_from_posted(spark, d), tx.placeholder_scrub, LABELS)


def collapse_spaces(spark: SparkSession, d: str) -> DataFrame:
    return _posted(spark, d).select("line_id", tx.collapse_spaces("item_text").alias("EcritureLib"))


def strip_separators(spark: SparkSession, d: str) -> DataFrame:
    rows = _labels_from_posted(spark, d)
    return rows.select(
        "line_id",
        tx.strip_chars("EcritureLib", "-/").alias("EcritureLib"),
        tx.strip_chars("JournalLib", "/").alias("JournalLib"),
        tx.strip_chars("PieceRef", "/").alias("PieceRef"),
    )


def strip_leading(spark: SparkSession, d: str) -> DataFrame:
    return _posted(spark, d).select(
        "line_id", tx.strip_leading("item_text").alias("trimmed"), tx.strip_leading_digits("item_text", fill=" ").alias("digits_to_space")
    )


def id_to_string_query(spark: SparkSession, d: str) -> DataFrame:
    return _posted(spark, d).select("line_id", id_to_string("gl_account").alias("gl_account"), id_to_string("offset_account").alias("offset_account"))


def format_dates(spark: SparkSession, d: str) -> DataFrame:
    return _posted(spark, d).select("line_id", dts.format_compact("posting_date").alias("compact"), dts.format_slashed("posting_date").alias("slashed"))


# Glossary -------------------------------------------------------------------------


def _rules(spark: SparkSession, d: str) -> list[gl.Rule]:
    return gl.validated_rules(spark, read_table(spark, d, "label_rules"))


def glossary_dictionary(spark: SparkSession, d: str) -> DataFrame:
    return gl.glossary_dictionary(_labels_from_posted(spark, d), _rules(spark, d), "translate", LABELS)


def glossary_chain(spark: SparkSession, d: str) -> DataFrame:
    return gl.glossary_chain(_labels_from_posted(spark, d), _rules(spark, d), "translate", LABELS)


def glossary_stages(spark: SparkSession, d: str) -> DataFrame:
    return gl.glossary_stages(_labels_from_posted(spark, d), _rules(spark, d), "translate", LABELS)


def label_rules_check(spark: SparkSession, d: str) -> DataFrame:
    return gl.label_rules_check(spark, read_table(spark, d, "label_rules"))


def _distinct_source_texts(*ledgers: DataFrame) -> DataFrame:
    """``(target_column, source_text, lines)`` for every non-null label text of the ledgers."""
    texts = F.array(*[F.struct(F.lit(t).alias("target_column"), F.col(s).alias("source_text")) for t, s in LABEL_SOURCES.items()])
    stacked = ledgers[0].select(F.inline(texts))
    for more in ledgers[1:]:
        stacked = stacked.union(more.select(F.inline(texts)))
    return stacked.where(F.col("source_text").isNotNull()).groupBy("target_column", "source_text").agg(F.count(F.lit(1)).alias("lines"))


def _translated(texts: DataFrame, rules: list[gl.Rule]) -> DataFrame:
    """Each distinct text with its translation; texts are grouped first, so each is translated once."""
    parts = []
    for target in LABELS:
        sub = texts.where(F.col("target_column") == target).withColumn("translated", F.col("source_text"))
        parts.append(gl.apply_steps(sub, "translated", gl.plan_steps(rules, "translate", target)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _translation_review(texts: DataFrame, rules: list[gl.Rule]) -> DataFrame:
    """Translations without placeholder leftovers, and whether they differ from the text."""
    out = _translated(texts, rules).withColumn("translated", tx.placeholder_scrub("translated"))
    return out.select("target_column", "source_text", "translated", "lines", (F.col("translated") != F.col("source_text")).alias("changed"))


def label_translation_review(spark: SparkSession, d: str) -> DataFrame:
    """Distinct source labels with their translation and frequency."""
    return _translation_review(_distinct_source_texts(_posted(spark, d)), _rules(spark, d))


def starter_rule_pack(spark: SparkSession, d: str) -> DataFrame:
    """Distinct labels of both ledgers as the library's own general rules translate them."""
    from grandlivre.rules import starter_rules

    texts = _distinct_source_texts(_posted(spark, d), read_table(spark, d, "ledger_parked"))
    return _translation_review(texts, gl.validated_rules(spark, starter_rules(spark)))


def untranslated_phrases(spark: SparkSession, d: str) -> DataFrame:
    """Frequent phrases that no translation rule covers."""
    from grandlivre.scratch import stored
    from grandlivre.session import new_work_dir, ship_package

    ship_package(spark)
    translated = _translated(_distinct_source_texts(_posted(spark, d)), _rules(spark, d))
    return ut.untranslated_phrases(stored(translated, new_work_dir(spark, "translated")), lambda df, name: stored(df, new_work_dir(spark, name)))


def rule_hit_counts(spark: SparkSession, d: str) -> DataFrame:
    """Lines each translation rule changed, counted over distinct texts weighted by their frequency."""
    from grandlivre.session import ship_package

    ship_package(spark)
    rules_df = read_table(spark, d, "label_rules")
    rules = gl.validated_rules(spark, rules_df)
    texts = _distinct_source_texts(_posted(spark, d))
    steps = {t: gl.plan_steps(rules, "translate", t) for t in LABELS}
    counted = gl.rule_hits(texts, "source_text", "lines", steps)
    listed = rules_df.where(F.col("stage") == "translate").select("stage", "target_column", F.col("seq").cast("int").alias("seq")).distinct()
    out = listed.join(counted, ["target_column", "seq"], "left")
    return out.select("stage", "target_column", "seq", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))


# Ledger operators -------------------------------------------------------------------


def project_entries(spark: SparkSession, d: str) -> DataFrame:
    return lg.project_entries(_posted(spark, d))


def lettering_fields(spark: SparkSession, d: str) -> DataFrame:
    rows = lg.lettering_fields(_posted(spark, d), "assignment", "entry_date")
    return rows.select("line_id", "EcritureLet", "DateLet")


def drop_null_amounts(spark: SparkSession, d: str) -> DataFrame:
    return lg.drop_null_amounts(_posted(spark, d)).select("line_id", "amount")


def debit_credit_split(spark: SparkSession, d: str) -> DataFrame:
    return lg.debit_credit_split(lg.drop_null_amounts(_posted(spark, d))).select("line_id", "Debit", "Credit")


def credit_abs(spark: SparkSession, d: str) -> DataFrame:
    return lg.credit_abs(lg.debit_credit_split(lg.drop_null_amounts(_posted(spark, d)))).select("line_id", "Debit", "Credit")


def fiscal_year_filter(spark: SparkSession, d: str) -> DataFrame:
    return lg.fiscal_year_filter(_posted(spark, d), DEFAULT_YEAR, 10, "posting_date").select("line_id", "posting_date")


def audit_layout(spark: SparkSession, d: str) -> DataFrame:
    rows = lg.debit_credit_split(lg.drop_null_amounts(lg.project_entries(_posted(spark, d))))
    rows = lg.credit_abs(rows).withColumn("CompAuxNum", F.lit(None).cast("string"))
    return lg.audit_layout(rows)


def unposted_items(spark: SparkSession, d: str) -> DataFrame:
    return lg.unposted_items(read_table(spark, d, "ledger_parked"), _posted(spark, d)).select("line_id", "doc_number")


def combine_ledgers(spark: SparkSession, d: str) -> DataFrame:
    rows = lg.combine_ledgers(_posted(spark, d), read_table(spark, d, "ledger_parked"))
    return rows.select("source", "line_id", "doc_number", "amount")


def opening_entries(spark: SparkSession, d: str) -> DataFrame:
    return lg.opening_entries(read_table(spark, d, "carry_forward"), read_table(spark, d, "account_map"), au.OPENING_DATE).select(*AUDIT_COLUMNS)


# Lookups ------------------------------------------------------------------------------


def mapping_table(spark: SparkSession, d: str) -> DataFrame:
    return lk.account_table(read_table(spark, d, "account_map"))


def account_label_lookup(spark: SparkSession, d: str) -> DataFrame:
    rows = lk.map_accounts(_posted(spark, d), read_table(spark, d, "account_map"), "gl_account")
    return rows.select("line_id", "CompteLib")


def account_number_map(spark: SparkSession, d: str) -> DataFrame:
    rows = lk.map_accounts(_posted(spark, d), read_table(spark, d, "account_map"), "gl_account")
    return rows.select("line_id", "CompteNum", "account_mapped")


def journal_header_lookup(spark: SparkSession, d: str) -> DataFrame:
    rows = lg.project_entries(_posted(spark, d))
    return lk.journal_header_lookup(rows, read_table(spark, d, "header_map")).select("line_id", "JournalLib")


def journal_code_lookup(spark: SparkSession, d: str) -> DataFrame:
    return _map_stage_journal(spark, d).select("line_id", "JournalLib")


def vendor_lookup(spark: SparkSession, d: str) -> DataFrame:
    rows = lk.vendor_lookup(lg.project_entries(_posted(spark, d)), read_table(spark, d, "vendor_map"))
    return rows.select("line_id", "CompAuxNum", "CompAuxLib")


# Label fills and repairs ------------------------------------------------------------------


def journal_label_default(spark: SparkSession, d: str) -> DataFrame:
    return lb.journal_label_default(lg.project_entries(_posted(spark, d))).select("line_id", "JournalLib")


def entry_label_default(spark: SparkSession, d: str) -> DataFrame:
    rows = lk.vendor_lookup(_map_stage_journal(spark, d), read_table(spark, d, "vendor_map"))
    return lb.entry_label_default(rows).select("line_id", "EcritureLib")


def piece_ref_default(spark: SparkSession, d: str) -> DataFrame:
    return lb.piece_ref_default(_map_stage_journal(spark, d)).select("line_id", "PieceRef")


def numeric_journal_repair(spark: SparkSession, d: str) -> DataFrame:
    return lb.numeric_journal_repair(_map_stage_journal(spark, d)).select("line_id", "JournalLib")


def numeric_entry_repair(spark: SparkSession, d: str) -> DataFrame:
    rows = _map_stage_journal(spark, d)
    numeric = tx.is_numeric("EcritureLib")
    return rows.select(
        "line_id",
        F.when(numeric, F.concat_ws("", "JournalLib", "EcritureNum")).otherwise(F.col("EcritureLib")).alias("with_number"),
        F.when(numeric, F.col("JournalLib")).otherwise(F.col("EcritureLib")).alias("without_number"),
    )


def prefix_label_rules(spark: SparkSession, d: str) -> DataFrame:
    rows = lk.map_accounts(_map_stage_journal(spark, d), read_table(spark, d, "account_map"))
    return lb.prefix_label_rules(rows).select("line_id", "EcritureLib")


# Pipeline stages -------------------------------------------------------------------------


def audit_lines_core(spark: SparkSession, d: str) -> DataFrame:
    return au.keyed_layout(_core(spark, d))


def ledger_mapping(spark: SparkSession, d: str) -> DataFrame:
    inputs, ctx = _ctx_rows(spark, d)
    return au.keyed_layout(au.ledger_mapping(inputs.posted, inputs.parked, ctx, "full"))


def _through(spark: SparkSession, d: str, last: str) -> DataFrame:
    inputs, ctx = _ctx_rows(spark, d)
    rows = au.ledger_mapping(inputs.posted, inputs.parked, ctx, "full")
    for name, stage in (("translation", au.label_translation), ("repair", au.label_repair), ("trim", au.label_trim), ("sanitise", au.label_sanitise)):
        rows = stage(rows, ctx)
        if name == last:
            return rows
    raise ValueError(last)


def label_translation(spark: SparkSession, d: str) -> DataFrame:
    return _through(spark, d, "translation").select("source", "line_id", *LABELS)


def label_repair(spark: SparkSession, d: str) -> DataFrame:
    return _through(spark, d, "repair").select("source", "line_id", "JournalLib", "PieceRef", "EcritureLib", "Debit", "Credit")


def label_trim(spark: SparkSession, d: str) -> DataFrame:
    return _through(spark, d, "trim").select("source", "line_id", "EcritureLib")


def label_sanitise(spark: SparkSession, d: str) -> DataFrame:
    return au.keyed_layout(_through(spark, d, "sanitise"))


def audit_file_full(spark: SparkSession, d: str) -> DataFrame:
    return au.audit_file_full(spark, read_inputs(spark, d))


def audit_file_basic(spark: SparkSession, d: str) -> DataFrame:
    return au.audit_file_basic(spark, read_inputs(spark, d))


def audit_file_year_opening(spark: SparkSession, d: str) -> DataFrame:
    return au.audit_file_year_opening(spark, read_inputs(spark, d, with_carry=True), DEFAULT_YEAR).drop("rank")


def prepend_opening(spark: SparkSession, d: str) -> DataFrame:
    inputs = read_inputs(spark, d, with_carry=True)
    core = au.audit_lines_core(inputs.posted, inputs.parked, inputs.masters.accounts)
    opening = lg.opening_entries(inputs.carry, inputs.masters.accounts, au.OPENING_DATE)
    return lg.prepend_opening(opening, core)


# Control reports ----------------------------------------------------------------------------


def balance_check(spark: SparkSession, d: str) -> DataFrame:
    return ck.balance_check(_core(spark, d))


def balance_by_company(spark: SparkSession, d: str) -> DataFrame:
    return ck.balance_by_company(_core(spark, d))


def document_balance(spark: SparkSession, d: str) -> DataFrame:
    return ck.document_balance(_core(spark, d))


def trial_balance(spark: SparkSession, d: str) -> DataFrame:
    return ck.trial_balance(_core(spark, d))


def journal_totals(spark: SparkSession, d: str) -> DataFrame:
    return ck.journal_totals(_core(spark, d))


def unmapped_accounts(spark: SparkSession, d: str) -> DataFrame:
    return ck.unmapped_accounts(_core(spark, d))


def account_mapping_proposals(spark: SparkSession, d: str) -> DataFrame:
    """A proposed chart prefix for every account without a mapping."""
    return pp.account_mapping_proposals(unmapped_accounts(spark, d), read_table(spark, d, "account_map"))


def monthly_results(spark: SparkSession, d: str) -> DataFrame:
    """Income and costs per company, heading and month."""
    return rs.monthly_results(_core(spark, d), au.FISCAL_START_MONTH)


def unmatched_offsets(spark: SparkSession, d: str) -> DataFrame:
    inputs = read_inputs(spark, d)
    rows = lg.drop_null_amounts(lg.combine_ledgers(inputs.posted, inputs.parked))
    vendors = lk.vendor_table(inputs.masters.vendors).select(F.col("vendor_no").alias("_vend_key"), F.col("vendor_name").alias("_vend_name"))
    return ck.unmatched_offsets(rows, vendors)


def mapping_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return ck.mapping_conflicts(*(read_table(spark, d, n) for n in ("account_map", "vendor_map", "journal_map", "header_map")))


def pending_parked_documents(spark: SparkSession, d: str) -> DataFrame:
    posted, parked = _posted(spark, d), read_table(spark, d, "ledger_parked")
    return ck.pending_parked_documents(lg.unposted_items(parked, posted))


def lettering_check(spark: SparkSession, d: str) -> DataFrame:
    """Balance of each lettering code; the open items are written line by line as a table of their own."""
    from grandlivre.scratch import stored
    from grandlivre.session import new_work_dir

    work = new_work_dir(spark, "lettering_check")
    lines = lg.combine_ledgers(_posted(spark, d), read_table(spark, d, "ledger_parked"))
    checked = stored(ck.lettering_check(lines), f"{work}/codes")
    ck.open_items(lines, checked).write.parquet(f"{work}/open_items")
    return checked


def repeated_lines(spark: SparkSession, d: str) -> DataFrame:
    """Ledger lines exported more than once."""
    return ck.repeated_lines(lg.combine_ledgers(_posted(spark, d), read_table(spark, d, "ledger_parked")))


def vat_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """VAT posted against VAT implied by tax codes, per account and month."""
    return ck.vat_reconciliation(_posted(spark, d), read_table(spark, d, "line_tax"), read_table(spark, d, "tax_codes"))


def account_ledger(spark: SparkSession, d: str) -> DataFrame:
    """Every account's lines in date order with the running balance."""
    return rn.account_ledger(_core(spark, d))


def entry_number_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Breaks in each journal's entry numbers."""
    return rn.entry_number_gaps(_core(spark, d))


def double_invoices(spark: SparkSession, d: str) -> DataFrame:
    """Vendor invoices that were probably entered twice."""
    return sb.double_invoices(read_table(spark, d, "vendor_items"))


def lettering_proposals(spark: SparkSession, d: str) -> DataFrame:
    """Open vendor items that settle each other."""
    from grandlivre.scratch import stored
    from grandlivre.session import new_work_dir

    return sb.lettering_proposals(read_table(spark, d, "vendor_items"), lambda df, name: stored(df, new_work_dir(spark, name)))


def vendor_suggestions(spark: SparkSession, d: str) -> DataFrame:
    """Known vendors for the names typed on items without a known vendor number."""
    return vd.vendor_suggestions(read_table(spark, d, "vendor_items"), read_table(spark, d, "vendor_map"))


def vendor_ageing(spark: SparkSession, d: str) -> DataFrame:
    """What is owed to each vendor at year-end, by days overdue."""
    from grandlivre.scratch import stored
    from grandlivre.session import new_work_dir

    closing = dt.date(DEFAULT_YEAR, 9, 30)
    return sb.vendor_ageing(read_table(spark, d, "vendor_items"), read_table(spark, d, "vendor_map"), closing, lambda df, name: stored(df, new_work_dir(spark, name)))
