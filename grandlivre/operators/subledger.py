"""Vendor subledger: invoices entered twice, open items that settle each other, and what is overdue."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grandlivre.functions.ids import id_to_string
from grandlivre.operators.lookups import vendor_table
from grandlivre.operators.ordering import nulls_last
from grandlivre.operators.running import running_totals
from grandlivre.session import ship_package

#: Days of one bucket when invoices are compared over time.
BUCKET_DAYS = 64


def _bare(number: str) -> Column:
    """An invoice number's letters and digits in lower case, null when there are none."""
    return F.nullif(F.lower(F.regexp_replace(number, r"[^\p{L}\p{Nd}]", "")), F.lit(""))


def double_invoices(items: DataFrame, days: int = 10) -> DataFrame:
    """Invoices that repeat an earlier one: ``item_id, earlier_item_id, days, amount, same_number``.

    An invoice repeats another of the same vendor and amount that has a different document
    number and is dated up to ``days`` before it (on the same date: has the lower
    ``item_id``). Only the latest such invoice is named. ``same_number`` tells whether the
    vendor's invoice numbers agree but for case and punctuation, null when one has none.

    Invoices are cut into buckets of dates, and the last days of each are seen by the next
    one too, so a vendor's standing amount over many years isn't sorted by a single task.
    Nor are pairs formed: the invoice before the run of equal document numbers is the answer.
    """
    if not 0 <= days < BUCKET_DAYS:
        raise ValueError(f"days must be below {BUCKET_DAYS}")
    wanted = (F.col("doc_type") == "KR") & (F.col("amount") != 0) & F.col("vendor_no").isNotNull() & F.col("doc_number").isNotNull() & F.col("doc_date").isNotNull()
    day = F.datediff("doc_date", F.lit("1970-01-01").cast("date"))
    invoices = items.where(wanted).select("item_id", id_to_string("vendor_no").alias("vendor"), "amount", "doc_number", "doc_date", _bare("invoice_no").alias("number"), day.alias("day"))
    own = F.floor(F.col("day") / BUCKET_DAYS)
    seen = F.when(F.pmod(F.col("day"), F.lit(BUCKET_DAYS)) >= BUCKET_DAYS - days, F.array(own, own + 1)).otherwise(F.array(own))
    rows = invoices.select("*", own.alias("own"), F.explode(seen).alias("bucket"))
    order = Window.partitionBy("vendor", "amount", "bucket").orderBy("day", "item_id")
    before = F.lag(F.struct("item_id", "doc_number", "day", "number")).over(order)
    rows = rows.withColumn("before", before)
    # The row before a run of equal document numbers holds for the whole run.
    other = F.last(F.when(F.col("before.doc_number") != F.col("doc_number"), F.col("before")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    found = rows.withColumn("other", other).where(F.col("bucket") == F.col("own"))
    apart = (F.col("day") - F.col("other.day")).cast("int")
    return found.where(apart <= days).select("item_id", F.col("other.item_id").alias("earlier_item_id"), apart.alias("days"), "amount", (F.col("number") == F.col("other.number")).alias("same_number"))


PARTY = ["company_code", "vendor"]


def _disjoint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of runs sorted by party and end, those that begin after the last one taken."""
    party, taken = None, 0
    for batch in batches:
        keep = []
        for key, start, end in zip(batch["party"], batch["start"], batch["end"]):
            if key != party:
                party, taken = key, 0
            keep.append(start >= taken)
            if keep[-1]:
                taken = end
        yield batch[keep]


def _settled_runs(items: DataFrame) -> DataFrame:
    """Items in runs of consecutive ones that sum to zero, with the run's lowest ``item_id``.

    A run lies between two places with the same running balance. Only such places are
    passed on to the choice of runs, which goes through them in order and remembers
    nothing but the end of the last run.
    """
    order = [*nulls_last("doc_date"), F.col("item_id")]
    totals = running_totals(items, PARTY, order, F.col("amount"))
    same = Window.partitionBy(*PARTY, "balance").orderBy("position")
    ends = totals.withColumn("start", F.coalesce(F.lag("position").over(same), F.when(F.col("balance") == 0, F.lit(0)))).where(F.col("start").isNotNull())
    party = F.to_json(F.struct(*PARTY)).alias("party")
    runs = ends.select(party, "start", F.col("position").alias("end")).repartition("party").sortWithinPartitions("party", "end")
    ship_package(items.sparkSession)
    chosen = runs.mapInPandas(_disjoint, "party string, start bigint, end bigint")
    places = chosen.select("party", "end", F.explode(F.sequence(F.col("start") + 1, F.col("end"))).alias("position"))
    members = totals.select(party, "position", "item_id", "amount").join(places, ["party", "position"])
    groups = members.groupBy("party", "end").agg(F.min("item_id").alias("group_id"))
    return members.join(groups, ["party", "end"]).select("item_id", "group_id", F.lit("run").alias("rule"), "amount")


def lettering_proposals(items: DataFrame, store) -> DataFrame:
    """Open items of one company and vendor that settle each other: ``item_id, group_id, rule, amount``.

    Three rules, each over what the ones before left open:

    * ``reference``: all items with the same invoice number, if they sum to zero;
    * ``amount``: of equal sizes, the k-th negative item with the k-th positive one, by date;
    * ``run``: consecutive items by date that sum to zero, as soon as they do.

    ``group_id`` is the group's lowest ``item_id``. No item is in two groups and every group
    sums to zero. Items without a vendor or an amount are left out. ``store(df, name)``
    keeps an intermediate table, so that later rules don't repeat the earlier ones.
    """
    wanted = F.col("vendor_no").isNotNull() & F.col("amount").isNotNull() & (F.col("amount") != 0)
    free = items.where(wanted).select("item_id", "company_code", id_to_string("vendor_no").alias("vendor"), "invoice_no", "doc_date", "amount")

    numbers = free.where(F.col("invoice_no").isNotNull()).groupBy(*PARTY, "invoice_no")
    settled = numbers.agg(F.min("item_id").alias("group_id"), F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")).where("n > 1 AND total = 0")
    settled = settled.select(F.col("company_code").alias("_company"), F.col("vendor").alias("_vendor"), F.col("invoice_no").alias("_number"), "group_id")
    match = F.col("company_code").eqNullSafe(F.col("_company")) & (F.col("vendor") == F.col("_vendor")) & (F.col("invoice_no") == F.col("_number"))
    marked = store(free.join(settled, match, "left").select(*free.columns, "group_id"), "references")
    first = marked.where("group_id IS NOT NULL").select("item_id", "group_id", F.lit("reference").alias("rule"), "amount")
    free = marked.where("group_id IS NULL").drop("group_id")

    size, sign = F.abs("amount"), F.signum("amount")
    kth = F.row_number().over(Window.partitionBy(*PARTY, size, sign).orderBy(F.col("doc_date").asc_nulls_last(), "item_id"))
    pair = Window.partitionBy(*PARTY, size, "k")
    paired = free.withColumn("k", kth).withColumn("n", F.count(F.lit(1)).over(pair)).withColumn("group_id", F.min("item_id").over(pair))
    paired = store(paired, "amounts")
    second = paired.where("n = 2").select("item_id", "group_id", F.lit("amount").alias("rule"), "amount")
    third = _settled_runs(paired.where("n = 1").drop("k", "n", "group_id"))
    return first.unionByName(second).unionByName(third)


#: Columns of an ageing report with the most days overdue that each takes.
AGES = {"not_due": 0, "overdue_1_30": 30, "overdue_31_60": 60, "overdue_61_90": 90, "overdue_over_90": None}


def vendor_ageing(items: DataFrame, vendors: DataFrame, closing: dt.date, store) -> DataFrame:
    """What is owed to each vendor of a company on the ``closing`` date, by days overdue.

    Items dated after ``closing`` or without a date or an amount don't count. Of the others,
    those that :func:`lettering_proposals` groups are settled; the rest is open. What is owed
    goes by its due date (its document date if it has none) into the columns of ``AGES``;
    ``unallocated`` is what was paid or credited without settling anything, and ``owed`` the
    balance. Items without a vendor number are always open and form a row per company.
    """
    dated = store(items.where((F.col("doc_date") <= F.lit(closing)) & (F.col("amount") != 0)), "dated")
    open_items = dated.join(lettering_proposals(dated, store).select("item_id"), "item_id", "left_anti")
    late = F.datediff(F.lit(closing), F.coalesce("due_date", "doc_date"))
    total = lambda which, amount: F.coalesce(F.sum(F.when(which, amount)), F.lit(0)).cast("decimal(38,2)")
    columns, above = [], None
    for name, most in AGES.items():
        within = F.col("amount") < 0
        within = within if above is None else within & (late > above)
        columns.append(total(within if most is None else within & (late <= most), -F.col("amount")).alias(name))
        above = most
    unallocated = total(F.col("amount") > 0, F.col("amount")).alias("unallocated")
    owed = total(F.lit(True), -F.col("amount")).alias("owed")
    by_vendor = open_items.groupBy("company_code", id_to_string("vendor_no").alias("vendor_no")).agg(F.count(F.lit(1)).alias("open_items"), *columns, unallocated, owed)
    named = by_vendor.join(vendor_table(vendors).select("vendor_no", "vendor_name"), "vendor_no", "left")
    return named.select("company_code", "vendor_no", "vendor_name", "open_items", *AGES, "unallocated", "owed")
