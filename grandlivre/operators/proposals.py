"""Proposed chart prefixes for accounts that the mapping file lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandlivre.operators.lookups import account_table


def beginnings(text: str) -> Column:
    """Every beginning of ``text``, from its first character to the whole; none for an empty text."""
    ends = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.filter(F.transform(ends, lambda n: F.substring(text, F.lit(1), n)), lambda b: b != "")


def account_mapping_proposals(unmapped: DataFrame, accounts: DataFrame) -> DataFrame:
    """A chart prefix for each unmapped account, from the mapped accounts whose numbers begin alike.

    ``unmapped`` has ``gl_account`` and ``lines``; ``accounts`` is the mapping file. Returns
    ``gl_account, lines, target_prefix, shared, neighbours, agreeing``. An account's neighbours
    are the mapped accounts that share the most leading characters with it; the prefix that
    most of them have is proposed, of equally frequent ones the smallest. Without any
    neighbour the prefix is null and the numbers are 0. Null accounts are left out.

    Mapped accounts are counted by beginning and prefix first, so accounts are joined to
    one row per beginning and never to each other.
    """
    known = account_table(accounts).where(F.col("target_prefix").isNotNull())
    votes = known.select(F.explode(beginnings("gl_account")).alias("beginning"), "target_prefix").groupBy("beginning", "target_prefix").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct((-F.col("n")).alias("order"), "target_prefix"))
    elected = votes.groupBy("beginning").agg(F.sum("n").alias("neighbours"), first.alias("first"))

    wanted = unmapped.where(F.col("gl_account").isNotNull()).select("gl_account", "lines")
    found = wanted.select("gl_account", F.explode(beginnings("gl_account")).alias("beginning")).join(elected, "beginning")
    closest = found.groupBy("gl_account").agg(F.max(F.struct(F.length("beginning").alias("shared"), "neighbours", "first")).alias("best"))
    out = wanted.join(closest, "gl_account", "left")
    return out.select(
        "gl_account",
        "lines",
        F.col("best.first.target_prefix").alias("target_prefix"),
        F.coalesce("best.shared", F.lit(0)).alias("shared"),
        F.coalesce("best.neighbours", F.lit(0).cast("bigint")).alias("neighbours"),
        F.coalesce(-F.col("best.first.order"), F.lit(0).cast("bigint")).alias("agreeing"),
    )
