"""Suggestions for the vendor of subledger items that only name one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandlivre.functions.ids import id_to_string
from grandlivre.operators.lookups import vendor_table

#: Letters of one part of a name.
PART = 3


def plain_name(name: str) -> Column:
    """The name in lower case with single spaces."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def name_parts(name: str) -> Column:
    """Distinct sequences of three characters; a shorter name is its own only part, an empty one has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - (PART - 1), F.lit(1)))
    return F.filter(F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(PART)))), lambda p: p != "")


def _telling_parts(names: DataFrame, frequency: DataFrame, least: float) -> DataFrame:
    """``names`` (plain, parts) once for each of its rarest parts, of which similar names share at least one."""
    each = names.select("plain", F.explode("parts").alias("part")).join(frequency, "part", "left")
    ranked = each.groupBy("plain").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "part"))).alias("ranked"))
    size = F.size("ranked")
    rarest = F.slice("ranked", F.lit(1), (size - F.ceil(size * least) + 1).cast("int"))
    return ranked.select("plain", F.col("ranked.part").alias("parts"), F.explode(rarest["part"]).alias("part"))


def vendor_suggestions(items: DataFrame, vendors: DataFrame, least: float = 0.5) -> DataFrame:
    """The most similar known vendor for each name typed without a known vendor number.

    Returns ``vendor_name, items, vendor_no, suggested_name, similarity``: one row per
    name as typed, with the number of its items. Similarity is the share of common parts in
    all parts of both names; the last three columns are null when no vendor reaches
    ``least``. Of equally similar vendors, the lowest number is named.

    Names that are similar enough share one of their rarest parts, so only names with such a
    part in common are compared. Items and vendors are first reduced to distinct names.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    known = vendor_table(vendors)
    typed = items.where(F.col("vendor_name").isNotNull()).groupBy("vendor_name", id_to_string("vendor_no").alias("number")).agg(F.count(F.lit(1)).alias("n"))
    typed = typed.join(known.select(F.col("vendor_no").alias("number")), "number", "left_anti")
    typed = typed.groupBy("vendor_name").agg(F.sum("n").alias("items")).withColumn("plain", plain_name("vendor_name"))

    first = F.min(F.struct("vendor_no", F.col("vendor_name").alias("suggested_name"))).alias("vendor")
    candidates = known.where(F.col("vendor_name").isNotNull()).withColumn("plain", plain_name("vendor_name")).groupBy("plain").agg(first).withColumn("parts", name_parts("plain"))
    frequency = candidates.select(F.explode("parts").alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    wanted = _telling_parts(typed.select("plain").distinct().withColumn("parts", name_parts("plain")), frequency, least)
    offered = _telling_parts(candidates, frequency, least).select(F.col("plain").alias("theirs"), F.col("parts").alias("their_parts"), "part")

    common = F.size(F.array_intersect("parts", "their_parts"))
    similarity = common / (F.size("parts") + F.size("their_parts") - common)
    near = F.least(F.size("parts"), F.size("their_parts")) >= least * F.greatest(F.size("parts"), F.size("their_parts"))
    pairs = wanted.join(offered, "part").where(near).select("plain", "theirs", similarity.alias("similarity")).where(F.col("similarity") >= least)
    named = pairs.join(candidates.select(F.col("plain").alias("theirs"), "vendor"), "theirs")
    best = named.groupBy("plain").agg(F.min(F.struct((-F.col("similarity")).alias("order"), "vendor")).alias("best"))
    found = typed.join(best, "plain", "left")
    return found.select("vendor_name", "items", "best.vendor.vendor_no", "best.vendor.suggested_name", (-F.col("best.order")).alias("similarity"))
