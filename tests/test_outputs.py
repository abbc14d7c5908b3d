"""Ordering, text and workbook output, the audit-line store and plan properties."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from grandlivre import queries
from grandlivre.operators import glossary as gl
from grandlivre.operators.checks import balance_check
from grandlivre.plans.audit import spread
from grandlivre.schema import AUDIT_COLUMNS, AUDIT_SCHEMA
from grandlivre.scratch import range_tasks


def fresh_dir() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="grandlivre-out-"), "out")


def _audit_rows(spark, rows):
    return spark.createDataFrame(rows, AUDIT_SCHEMA).select(F.lit("posted").alias("source"), F.monotonically_increasing_id().alias("line_id"), *AUDIT_COLUMNS)


def _line(**values):
    base = {c: None for c in AUDIT_COLUMNS}
    base.update(values)
    return tuple(base[c] for c in AUDIT_COLUMNS)


def test_lines_of_a_few_splits_are_dealt_evenly(spark):
    cores = spark.sparkContext.defaultParallelism
    lines = spark.range(0, 200_000, numPartitions=cores + 1).withColumnRenamed("id", "line_id")
    dealt = spread(lines, [lines, lines.where("line_id < 0")]).groupBy(F.spark_partition_id()).count().collect()
    assert len(dealt) == 2 * cores
    assert max(n for _, n in dealt) < 2 * 200_000 / len(dealt)
    many = spark.range(0, 100, numPartitions=3 * cores).withColumnRenamed("id", "line_id")
    assert spread(many, [many]) is many


def test_large_tables_are_sorted_by_more_tasks(spark):
    folder = fresh_dir()
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/part.parquet", "wb") as f:
        f.truncate(4 << 30)
    assert range_tasks(spark, folder) >= 100


def test_balance_of_nothing_is_balanced(spark):
    empty = spark.createDataFrame([], AUDIT_SCHEMA)
    row = balance_check(empty).first()
    assert (row["debit"], row["credit"], row["difference"], row["balanced"]) == (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), True)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_full_profile_laws(spark, sf001):
    full = queries.audit_file_full(spark, sf001)
    core = queries.audit_lines_core(spark, sf001)
    assert full.count() == core.count()
    bad = full.where((F.col("Debit") < 0) | (F.col("Credit") < 0) | ((F.col("Debit") != 0) & (F.col("Credit") != 0)))
    assert bad.count() == 0
    joined = full.join(core.select("source", "line_id", F.col("Debit").alias("d"), F.col("Credit").alias("c")), ["source", "line_id"])
    assert joined.where((F.col("Debit") != F.col("d")) | (F.col("Credit") != F.col("c"))).count() == 0
    # Labels end up upper case. Checked with an aggregate: a filter on a label would be
    # pushed down through every label step and grow with each of them.
    lower = full.agg(F.sum(F.when(F.col("EcritureLib") != F.upper("EcritureLib"), 1).otherwise(0))).first()[0]
    assert lower == 0


def test_glossary_matches_a_plain_loop_on_real_labels(spark, sf001):
    """The native rule engine agrees with a straightforward Python loop over the same rules."""
    rules = gl.validated_rules(spark, spark.read.parquet(os.path.join(sf001, "label_rules.parquet")))
    texts = spark.read.parquet(os.path.join(sf001, "ledger_posted.parquet")).select(F.col("item_text").alias("EcritureLib")).distinct()
    got = {r[0]: r[1] for r in gl.glossary_stages(texts.withColumn("src", F.col("EcritureLib")), rules, "translate", ["EcritureLib"]).select("src", "EcritureLib").collect()}
    steps = gl.plan_steps(rules, "translate", "EcritureLib")
    plan = [(s.dictionary, [gl._python_rule(r) for r in s.rules]) for s in steps]
    for src, translated in got.items():
        if src is None:
            assert translated is None
            continue
        cur = src
        for dictionary, funcs in plan:
            snap = cur
            for matches, apply in funcs:
                if not dictionary or matches(snap):
                    cur = apply(cur)
        assert translated == cur, src


def test_label_steps_are_small_enough_to_be_compiled(spark, sf001):
    """Java only interprets methods of more than 8,000 bytes, which takes several times as long."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = queries.audit_file_full(spark, sf001)._jdf.queryExecution().executedPlan()
        debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", debug.codegenString(plan))]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sizes and max(sizes) <= 8000
