"""Property checks: amount laws and the rule engine against a plain loop on generated input.

Texts and rules here are generated for the test.
"""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grandlivre.operators import glossary as gl
from grandlivre.operators import ledger as lg

amounts = st.lists(st.one_of(st.none(), st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False)), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(amounts)
def test_split_laws(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id int, amount decimal(18,2)")
    split = lg.debit_credit_split(lg.drop_null_amounts(df))
    rows = lg.credit_abs(split).collect()
    assert len(rows) == sum(v is not None for v in values)
    for r in rows:
        assert r["Debit"] - r["Credit"] == r["amount"]
        assert r["Debit"] >= 0 and r["Credit"] >= 0 and (r["Debit"] == 0 or r["Credit"] == 0)
    for r in split.collect():
        assert r["Debit"] + r["Credit"] == r["amount"] and r["Debit"] >= Decimal(0) >= r["Credit"]


alphabet = st.text(alphabet="abc ", min_size=0, max_size=8)
rule = st.tuples(st.text(alphabet="abc", min_size=1, max_size=3), st.text(alphabet="abcx", max_size=3), st.sampled_from([None, "g1", "g2"]))


@settings(max_examples=10, deadline=None)
@given(st.lists(rule, min_size=1, max_size=8), st.lists(alphabet, min_size=1, max_size=10))
def test_rule_engine_matches_plain_loop(spark, rules, texts):
    table = [gl.Rule("translate", "EcritureLib", i + 1, p, r, False, g) for i, (p, r, g) in enumerate(rules)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, EcritureLib string").repartition(3)
    got = {r["id"]: r["EcritureLib"] for r in gl.glossary_stages(df, table, "translate", ["EcritureLib"]).collect()}
    for i, text in enumerate(texts):
        cur = text
        for step in gl.plan_steps(table, "translate", "EcritureLib"):
            snap = cur
            for r in step.rules:
                if not step.dictionary or r.pattern in snap:
                    cur = cur.replace(r.pattern, r.replacement)
        assert got[i] == cur, (text, rules)
