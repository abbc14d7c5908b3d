"""Compare two versions of an audit file line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandlivre.schema import AUDIT_COLUMNS

KEY = ["source", "line_id"]


def changed_lines(delivered: DataFrame, current: DataFrame) -> DataFrame:
    """Lines that differ between two keyed audit files: ``source, line_id, change, changed_columns``.

    ``change`` is ``added`` (only in ``current``), ``removed`` (only in ``delivered``) or
    ``changed``; then ``changed_columns`` names the differing columns in file order, joined
    by commas. Null equals null. The current file therefore has as many lines as the
    delivered one, plus the added, minus the removed.

    Both versions meet in one shuffle on the line's key, which spreads evenly.
    """
    old = delivered.select(*KEY, F.struct(*AUDIT_COLUMNS).alias("_old"))
    new = current.select(*KEY, F.struct(*AUDIT_COLUMNS).alias("_new"))
    both = old.join(new, KEY, "full_outer")
    names = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), c) for c in AUDIT_COLUMNS]))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(F.size(names) > 0, "changed")
    listed = F.when(F.col("change") == "changed", F.array_join(names, ","))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(*KEY, "change", listed.alias("changed_columns"))
