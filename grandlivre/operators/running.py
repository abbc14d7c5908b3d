"""Running balances and gaps in number sequences, in two passes over sorted ranges.

A window over a whole account or journal would run in one task however busy it is.
Here the rows are range-shuffled in their full order, so a busy group spreads over many
tasks. Each range is worked out on its own; what earlier ranges of the same group add up
to is then carried over by a table with at most one row per range, since only the first
group of a range can have begun before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grandlivre.operators.ordering import entry_sort_keys, nulls_last, stored_ranges
from grandlivre.schema import TOTAL


def running_totals(df: DataFrame, by: Sequence[str], order: list[Column], amount: Column, tasks: int | None = None) -> DataFrame:
    """``df`` with ``position`` (from 1) and ``balance`` (exact sum of ``amount`` so far) within each ``by`` group.

    Rows of a group count in ``order``, ascending with nulls first, which should be total. Nulls in ``by`` form groups
    of their own.
    """
    keys = [F.col(c) for c in by] + order
    ranges = stored_ranges(df.withColumn("_amount", F.coalesce(amount, F.lit(0)).cast(TOTAL)), keys, tasks)
    so_far = Window.partitionBy("_part", *by).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    local = ranges.select("*", F.count(F.lit(1)).over(so_far).alias("_rows"), F.sum("_amount").over(so_far).alias("_sum"))
    parts = ranges.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_n"), F.sum("_amount").alias("_total"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(F.col("_part").alias("_into"), *[F.col(c).alias(f"_by_{c}") for c in by], F.sum("_n").over(earlier).alias("_before"), F.sum("_total").over(earlier).alias("_brought"))
    carried = F.broadcast(carried.where(F.col("_before").isNotNull()))
    same = F.col("_part") == F.col("_into")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    joined = local.join(carried, same, "left")
    return joined.select(
        *df.columns,
        (F.col("_rows") + F.coalesce("_before", F.lit(0))).alias("position"),
        (F.col("_sum") + F.coalesce("_brought", F.lit(0))).cast(TOTAL).alias("balance"),
    )


def account_ledger(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """The general ledger: every account's lines in date order with the running balance after each line.

    Lines without a date come last; within a date the written order of the audit file
    holds. An account's last balance is its balance in the trial balance.
    """
    columns = ["source", "line_id", "CompteNum", "CompteLib", "EcritureDate", "EcritureNum", "Debit", "Credit"]
    order = [*nulls_last("EcritureDate"), *entry_sort_keys()]
    rows = running_totals(lines.select(*columns), ["CompteNum"], order, F.col("Debit") - F.col("Credit"), tasks)
    return rows.select(*columns[:4], "position", *columns[4:], "balance")


def entry_number_gaps(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Unused numbers between used ones, per journal: ``JournalCode, first_missing, last_missing, missing``.

    Entry numbers of 1 to 18 ASCII digits count as whole numbers; others are left out. A
    null journal is a journal of its own.
    """
    whole = F.when(F.col("EcritureNum").rlike(r"^[0-9]{1,18}\z"), F.col("EcritureNum")).cast("bigint")
    numbers = lines.select("JournalCode", whole.alias("_number")).where(F.col("_number").isNotNull()).distinct()
    ranges = stored_ranges(numbers, [F.col("JournalCode"), F.col("_number")], tasks)
    entry = F.struct("JournalCode", "_number")
    within = ranges.withColumn("_previous", F.lag(entry).over(Window.partitionBy("_part").orderBy("_local")))
    lasts = ranges.groupBy("_part").agg(F.max_by(entry, "_local").alias("_last"))
    borders = lasts.select(F.col("_part").alias("_into"), F.lag("_last").over(Window.orderBy("_part")).alias("_border"))
    joined = within.join(F.broadcast(borders), (F.col("_part") == F.col("_into")) & (F.col("_local") == 0), "left")
    joined = joined.withColumn("_previous", F.coalesce("_previous", "_border"))
    used = F.col("_previous._number")
    gap = F.col("_previous.JournalCode").eqNullSafe(F.col("JournalCode")) & (F.col("_number") - used > 1)
    found = joined.where(F.col("_previous").isNotNull() & gap)
    return found.select("JournalCode", (used + 1).alias("first_missing"), (F.col("_number") - 1).alias("last_missing"), (F.col("_number") - used - 1).alias("missing"))
