"""The audit-file pipelines as lazy chains of DataFrame steps.

Two profiles share the operators:

* ``full``: mapping, translation, repairs, trimming, sanitising to plain
  ASCII and a final upper-casing; optional fiscal-year window and opening
  lines; workbook and text output.
* ``basic``: mapping with lettering fields, translation and repairs only.

Every stage is a narrow projection over the combined ledger lines except the
join of parked lines to the posted document numbers and the master-file
lookups (broadcast when their measured size allows). The label steps read each
other's output, so their order is part of the result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandlivre.functions import text as tx
from grandlivre.operators import labels as lb
from grandlivre.operators import ledger as lg
from grandlivre.operators.glossary import Rule, glossary_stages, validated_rules
from grandlivre.operators.lookups import Lookups, journal_code_lookup, journal_header_lookup, map_accounts, prepare_lookups, vendor_lookup
from grandlivre.schema import AUDIT_COLUMNS, AUDIT_STRING_COLUMNS, LABELS
from grandlivre.sources.tables import Inputs

KEY = ["source", "line_id"]
# Staging columns carried through the stages for reports and lettering.
CARRIED = ("company_code", "assignment", "amount")
# Default opening date and fiscal-year start month.
OPENING_DATE = dt.date(2018, 10, 28)
FISCAL_START_MONTH = 10
# Splits of a scan for each core from which its lines needn't be dealt out anew.
SPLITS_PER_CORE = 3


@dataclass(frozen=True)
class Context:
    """What every stage of one run needs besides the ledger lines."""

    lookups: Lookups
    rules: list[Rule]


def prepare(spark: SparkSession, inputs: Inputs, broadcast_check: bool = True) -> Context:
    """Validate the rule table (raising on faulty rules) and reduce the master files once."""
    m = inputs.masters
    rules = validated_rules(spark, m.rules)
    return Context(prepare_lookups(m.accounts, m.vendors, m.journals, m.headers, broadcast_check), rules)


def spread(df: DataFrame, inputs: Sequence[DataFrame], key: str = "line_id") -> DataFrame:
    """Deal ``df`` evenly over the cluster's cores unless one of its ``inputs`` scans into several splits per core.

    The label stages are CPU-bound row-by-row work with no shuffle of their
    own, so they run with the parallelism of the scan. With fewer splits than
    cores, some cores would have nothing to do; with slightly more, nearly all
    would wait for a second turn of a few. Splits of different inputs don't add
    up, as the lines may all lie in one of them. Only the input scans are
    inspected, which plans them without running anything. Lines whose keys
    follow each other stay together in runs of 256, since they share texts.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if max(i.rdd.getNumPartitions() for i in inputs) >= cores * SPLITS_PER_CORE:
        return df
    return df.repartition(cores * 2, F.shiftright(key, 8))


def entry_lines(posted: DataFrame, parked: DataFrame) -> DataFrame:
    """Combined ledger lines with an amount, projected to audit fields, amounts split."""
    rows = spread(lg.combine_ledgers(posted, parked), [posted, parked])
    rows = lg.project_entries(rows, keep=("company_code", "assignment"))
    rows = lg.drop_null_amounts(rows)
    return lg.debit_credit_split(rows).withColumn("CompAuxNum", F.lit(None).cast("string"))


def audit_lines_core(posted: DataFrame, parked: DataFrame, accounts) -> DataFrame:
    """Audit lines with mapped accounts and split, non-negative amounts, before label work.

    Keeps ``company_code``, ``amount``, ``account_mapped`` and the raw
    ``gl_account`` as staging columns for the control reports.
    """
    rows = entry_lines(posted, parked).withColumn("gl_account", F.col("CompteNum"))
    return lg.credit_abs(map_accounts(rows, accounts))


def ledger_mapping(posted: DataFrame, parked: DataFrame, ctx: Context, profile: str = "full") -> DataFrame:
    """Map stage: accounts, journal labels, vendors and default line texts."""
    rows = entry_lines(posted, parked)
    if profile == "basic":
        rows = lg.lettering_fields(rows)
    rows = map_accounts(rows, ctx.lookups)
    rows = lb.journal_label_default(rows)
    rows = journal_header_lookup(rows, ctx.lookups)
    rows = journal_code_lookup(rows, ctx.lookups)
    rows = vendor_lookup(rows, ctx.lookups)
    if profile == "full":
        rows = rows.withColumn("EcritureLib", tx.collapse_spaces("EcritureLib"))
    rows = lb.entry_label_default(rows)
    if profile == "basic":
        rows = rows.withColumn("EcritureLib", tx.strip_leading_digits("EcritureLib"))
    return rows


def label_translation(rows: DataFrame, ctx: Context) -> DataFrame:
    """Translate the three labels with stage 'translate', then delete placeholder leftovers.

    Placeholders are deleted like the matches of plain-text rules that follow the last one.
    """
    last = max((r.seq for r in ctx.rules), default=0)
    scrub = [Rule("translate", c, last + n, p, "", False) for c in LABELS for n, p in enumerate(tx.PLACEHOLDERS, start=1)]
    return glossary_stages(rows, [*ctx.rules, *scrub], "translate", LABELS)


def label_repair(rows: DataFrame, ctx: Context) -> DataFrame:
    """Numeric journal labels, journal codes, fix-up rules, default references, numeric texts, upper case, credits."""
    rows = lb.numeric_journal_repair(rows)
    rows = journal_code_lookup(rows, ctx.lookups)
    rows = glossary_stages(rows, ctx.rules, "fixup", LABELS)
    rows = lb.piece_ref_default(rows)
    rows = lb.numeric_entry_repair(rows, with_number=True)
    rows = lb.map_labels(rows, tx.upper_full, LABELS)
    return lg.credit_abs(rows)


def label_trim(rows: DataFrame, ctx: Context) -> DataFrame:
    """Numeric or '5'-prefixed texts to the journal label, leading junk removed, upper-case fix-ups."""
    rows = lb.numeric_entry_repair(rows, with_number=False)
    rows = lb.journal_prefix_rule(rows)
    rows = rows.withColumn("EcritureLib", tx.strip_leading("EcritureLib"))
    return glossary_stages(rows, ctx.rules, "post_upper", ["EcritureLib"])


def label_sanitise(rows: DataFrame, ctx: Context) -> DataFrame:
    """Plain-ASCII labels, invoice and depreciation prefixes and final repairs."""
    rows = rows.withColumns({c: tx.cell_replace(c) for c in AUDIT_STRING_COLUMNS})
    rows = lb.map_labels(rows, lambda c: tx.strip_leading_digits(tx.accent_fold(c), fill=" "), LABELS)
    rows = lb.map_labels(rows, tx.charset_whitelist, LABELS)
    rows = lb.invoice_prefix_rule(rows)
    rows = glossary_stages(rows, ctx.rules, "post_filter", LABELS)
    rows = lb.depreciation_prefix_rule(rows)
    rows = lb.map_labels(rows, tx.strip_leading_space, LABELS)
    rows = lb.numeric_journal_repair(rows)
    rows = journal_code_lookup(rows, ctx.lookups)
    rows = lb.numeric_entry_repair(rows, with_number=False)
    return lb.piece_ref_fallback(rows)


def finished_labels(rows: DataFrame) -> DataFrame:
    """The same rows, with labels that later filters don't reach through.

    Spark would otherwise copy a filter on a label through every label step,
    which takes longer to plan than to run.
    """
    others = [c for c in rows.columns if c not in LABELS]
    return rows.select(*others, F.inline(F.array(F.struct(*LABELS))))


def full_rows(posted: DataFrame, parked: DataFrame, ctx: Context) -> DataFrame:
    """Full-profile audit lines with their key and staging columns (not yet laid out)."""
    rows = ledger_mapping(posted, parked, ctx, "full")
    rows = label_translation(rows, ctx)
    rows = label_repair(rows, ctx)
    rows = label_trim(rows, ctx)
    rows = label_sanitise(rows, ctx)
    return finished_labels(lb.map_labels(rows, tx.upper_full, LABELS))


def basic_rows(posted: DataFrame, parked: DataFrame, ctx: Context) -> DataFrame:
    """Basic-profile audit lines with their key and staging columns."""
    rows = ledger_mapping(posted, parked, ctx, "basic")
    rows = glossary_stages(rows, ctx.rules, "translate", LABELS)
    rows = lb.map_labels(rows, lambda c: tx.strip_chars(c, "/"), LABELS)
    rows = rows.withColumn("EcritureLib", tx.strip_chars("EcritureLib", "-"))
    rows = lb.map_labels(rows, tx.placeholder_scrub, LABELS)
    rows = lb.numeric_journal_repair(rows)
    rows = journal_code_lookup(rows, ctx.lookups)
    rows = glossary_stages(rows, ctx.rules, "fixup", LABELS)
    rows = lb.piece_ref_default(rows)
    rows = lb.numeric_entry_repair(rows, with_number=True)
    rows = rows.withColumn("EcritureLib", tx.upper_full("EcritureLib"))
    return finished_labels(lg.credit_abs(rows))


def keyed_layout(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """``source``, ``line_id``, the 18 audit columns and any ``extra`` columns."""
    return rows.select(*KEY, *AUDIT_COLUMNS, *extra)


def audit_file_full(spark: SparkSession, inputs: Inputs, extra: Sequence[str] = ()) -> DataFrame:
    """The full-profile audit lines, keyed by source and line id."""
    ctx = prepare(spark, inputs)
    return keyed_layout(full_rows(inputs.posted, inputs.parked, ctx), extra)


def audit_file_basic(spark: SparkSession, inputs: Inputs, extra: Sequence[str] = ()) -> DataFrame:
    """The basic-profile audit lines, keyed by source and line id."""
    ctx = prepare(spark, inputs)
    return keyed_layout(basic_rows(inputs.posted, inputs.parked, ctx), extra)


def opening_lines(carry: DataFrame, accounts, date: dt.date = OPENING_DATE) -> DataFrame:
    """Opening lines keyed like ledger lines: source 'opening', null line id."""
    return lg.opening_entries(carry, accounts, date).select(
        F.lit(lg.OPENING).alias("source"), F.lit(None).cast("bigint").alias("line_id"), *AUDIT_COLUMNS
    )


def audit_file_year_opening(
    spark: SparkSession,
    inputs: Inputs,
    year: int | None,
    opening_date: dt.date = OPENING_DATE,
    start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Full-profile lines of one fiscal year (None: of all) with opening lines, plus a ``rank`` column (openings 0).

    The parked-versus-posted test uses every posted line, whatever its year;
    only the finished lines are windowed, on their posting date.
    """
    if inputs.carry is None:
        raise ValueError("opening lines need the carry-forward table")
    ctx = prepare(spark, inputs)
    ledger = keyed_layout(full_rows(inputs.posted, inputs.parked, ctx))
    if year is not None:
        ledger = lg.fiscal_year_filter(ledger, year, start_month)
    opening = opening_lines(inputs.carry, ctx.lookups, opening_date)
    return opening.withColumn("rank", F.lit(0)).unionByName(ledger.withColumn("rank", F.lit(1)))
