"""Filters on finished labels, large rule and mapping tables, and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grandlivre import queries as q
from grandlivre.operators import glossary as gl
from grandlivre.operators.lookups import journal_header_lookup, vendor_lookup


def test_filter_on_a_label_returns(spark, tiny):
    lines = q.audit_file_full(spark, tiny)
    label = lines.groupBy("JournalLib").count().orderBy(F.desc("count"), "JournalLib").first()
    assert lines.where(F.col("JournalLib") == label["JournalLib"]).count() == label["count"]


def test_large_rule_tables_are_checked(spark):
    rules = spark.range(20_001).select(
        F.lit("translate").alias("stage"), F.lit("EcritureLib").alias("target_column"), F.col("id").cast("int").alias("seq"),
        F.lit("a").alias("pattern"), F.when(F.col("id") > 0, "b").alias("replacement"), F.lit(False).alias("is_regex"),
    )
    assert [tuple(r) for r in gl.label_rules_check(spark, rules).collect()] == [("translate", "EcritureLib", 0, "null_replacement")]


def test_replacement_of_a_missing_group_stops_the_run(spark):
    rules = spark.createDataFrame([("translate", "EcritureLib", 1, "(a)b", "$3", True, None)], gl.RULE_SCHEMA)
    with pytest.raises(gl.RuleTableError, match="missing_group"):
        gl.validated_rules(spark, rules)


def test_large_header_maps_and_null_offsets(spark):
    headers = spark.range(9000).select(F.concat(F.lit("t"), "id").alias("header_text"), F.concat(F.lit("l"), "id").alias("journal_label"), F.col("id").alias("row_no"))
    lines = spark.createDataFrame([("t5",), ("t9001",), (None,)], "JournalLib string")
    assert sorted(str(r[0]) for r in journal_header_lookup(lines, headers).collect()) == ["None", "l5", "t9001"]
    vendors = spark.createDataFrame([("7", "Sept", 1)], "vendor_no string, vendor_name string, row_no long")
    offsets = spark.createDataFrame([(1, None), (2, "7.0"), (3, None)], "line_id long, CompAuxLib string")
    found = vendor_lookup(offsets, vendors, broadcast_check=False).select("line_id", "CompAuxLib", "CompAuxNum").collect()
    assert sorted(map(tuple, found)) == [(1, None, None), (2, "Sept", "FSept"), (3, None, None)]
