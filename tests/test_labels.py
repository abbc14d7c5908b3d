"""Hand-worked vectors for the label functions and the rule engine.

All texts below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grandlivre.functions import text as tx
from grandlivre.functions.ids import id_to_string
from grandlivre.operators import glossary as gl
from grandlivre.operators import labels as lb


def col_values(spark, values, fn, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_is_numeric_follows_unicode_numeric_type(spark):
    yes = ["123", "١٢٣", "½", "Ⅻ", "二"]
    no = ["1.5", "-1", "12 34", "", "12a"]
    got = col_values(spark, yes + no + [None], tx.is_numeric)
    assert got == [True] * len(yes) + [False] * len(no) + [None]


def test_numerals_of_several_scripts_in_one_text(spark):
    texts = ["12二", "二12", "1", "1" * 20000, "12a", "a12", "二a", "12 ", " ", "", "-1", "1\n", "½", "\U00010107" + "3"]
    assert col_values(spark, texts, tx.is_numeric) == [t.isnumeric() for t in texts]
    assert col_values(spark, ["-_a", "-é", "!½", "§ab", "_x", "A-", "--"], tx.strip_leading_nonword) == ["_a", "é", "½", "ab", "_x", "A-", ""]


def test_strip_leading_passes(spark):
    assert col_values(spark, ["12 - 34 X", "007", "  x", "_a", "-- b", None], tx.strip_leading) == ["34 X", "", "x", "_a", "b", None]
    assert col_values(spark, ["007 Parking", "123", "Parking"], lambda c: tx.strip_leading_digits(c, " ")) == ["  Parking", " ", "Parking"]


def test_placeholders_collapse_and_separators(spark):
    assert col_values(spark, ["a nan b", "x NaT y nannan z", "nan", "a  nan  b"], tx.placeholder_scrub) == ["ab", "xyz", "nan", "a  b"]
    assert col_values(spark, ["a   b + c", "a\t\tb", " x  "], tx.collapse_spaces) == ["a b + c", "a\t\tb", " x "]
    assert col_values(spark, ["a-b/c–d"], lambda c: tx.strip_chars(c, "-/")) == ["abc–d"]


def test_cell_replace_only_whole_cells(spark):
    got = col_values(spark, ["&", " & ", "A & B", "&&", "& ", None], tx.cell_replace)
    assert got == [" ET ", " ET ", "A & B", "&&", "& ", None]


def test_upper_fold_and_whitelist(spark):
    assert col_values(spark, ["straße", "ﬁn"], tx.upper_full) == ["STRASSE", "FIN"]

    def chain(c):
        return tx.charset_whitelist(tx.accent_fold(tx.upper_full(c)))

    assert col_values(spark, ["Reçu: café-1", "ÉÔÀÈÛ Ê", "a b\tc٣"], chain) == ["REU CAFE-1", "EOAEU ", "A B\tC"]


def test_id_to_string(spark):
    got = col_values(spark, ["5001.0", "5001.00", "5001.0 ", "5001", None, "0.0"], id_to_string)
    assert got == ["5001", "5001.00", "5001.0 ", "5001", None, "0"]


def _rules(rows):
    return [gl.Rule(*r) for r in rows]


def _translate(spark, texts, rules, fn=gl.glossary_stages):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, EcritureLib string")
    out = fn(df, rules, "translate", ["EcritureLib"])
    return [r[0] for r in out.orderBy("id").select("EcritureLib").collect()]


def test_chain_sees_previous_output(spark):
    rules = _rules([("translate", "EcritureLib", 1, "cat", "dog", False, None), ("translate", "EcritureLib", 2, "dog", "fox", False, None)])
    assert _translate(spark, ["cat", "dog", "cat dog", None], rules) == ["fox", "fox", "fox fox", None]


def test_dictionary_tests_value_before_group(spark):
    rules = _rules([("translate", "EcritureLib", 1, "cat", "dog", False, "g"), ("translate", "EcritureLib", 2, "dog", "fox", False, "g")])
    assert _translate(spark, ["cat", "dog", "cat dog"], rules) == ["dog", "fox", "fox fox"]


def test_dictionary_duplicate_pattern_keeps_first_place_last_value(spark):
    rules = _rules(
        [
            ("translate", "EcritureLib", 1, "ab", "X", False, "g"),
            ("translate", "EcritureLib", 2, "b", "Y", False, "g"),
            ("translate", "EcritureLib", 3, "ab", "Z", False, "g"),
        ]
    )
    # 'ab' runs first (its first row) with the last replacement 'Z'; 'b' matched the start value, so it runs too.
    assert _translate(spark, ["ab b"], rules) == ["Z Y"]


def test_regex_rules_and_groups(spark):
    rules = _rules(
        [
            ("translate", "EcritureLib", 1, "Apr.", "Avr.", True, None),
            ("translate", "EcritureLib", 2, "Q([1-4])", "T$1", True, None),
        ]
    )
    assert _translate(spark, ["Apron Q3 Q9", "Apr. Q1"], rules) == ["Avr.n T3 Q9", "Avr. T1"]


def test_groups_and_chain_order_by_seq(spark):
    rules = _rules(
        [
            ("translate", "EcritureLib", 5, "b", "c", False, None),
            ("translate", "EcritureLib", 2, "a", "b", False, "g"),
            ("translate", "EcritureLib", 9, "c", "d", False, "h"),
        ]
    )
    assert _translate(spark, ["a"], rules) == ["d"]
    assert _translate(spark, ["a"], rules, gl.glossary_chain) == ["a"]
    assert _translate(spark, ["a"], rules, gl.glossary_dictionary) == ["b"]


def test_no_rules_leave_values(spark):
    assert _translate(spark, ["x", None], []) == ["x", None]


def test_rule_check_lists_each_fault():
    rules = _rules(
        [
            ("translate", "EcritureLib", 1, "a", "b", False, None),
            ("translate", "EcritureLib", 1, "c", "d", False, None),
            ("nope", "Other", 2, "", None, False, None),
            ("fixup", "PieceRef", 3, "([", "x", True, None),
        ]
    )
    faults = gl.check_rules(rules)
    assert ("translate", "EcritureLib", 1, "duplicate_seq") in faults
    assert {("nope", "Other", 2, r) for r in ("unknown_stage", "unknown_column", "empty_pattern", "null_replacement")} <= set(faults)
    assert ("fixup", "PieceRef", 3, "bad_regex") in faults


def test_validated_rules_stop_on_faults(spark):
    df = spark.createDataFrame([("translate", "EcritureLib", 1, "a", None, False, None)], gl.RULE_SCHEMA)
    with pytest.raises(gl.RuleTableError):
        gl.validated_rules(spark, df)


def test_defaults_leave_out_null_parts(spark):
    rows = [
        # (EcritureLib, JournalLib, CompAuxLib, EcritureNum, PieceRef, PieceDate)
        (None, "Achats", "ACME", "42", None, "2019-03-05"),
        (None, "Achats", None, "42", None, None),
        (None, None, None, None, "R1", None),
        ("txt", None, None, None, "", "2019-03-05"),
    ]
    df = spark.createDataFrame(rows, "EcritureLib string, JournalLib string, CompAuxLib string, EcritureNum string, PieceRef string, PieceDate string")
    df = df.withColumn("PieceDate", F.col("PieceDate").cast("date"))
    out = lb.piece_ref_default(lb.entry_label_default(df)).select("EcritureLib", "PieceRef").collect()
    assert [tuple(r) for r in out] == [("Achats de ACME", "Achats 20190305"), ("Achats42", "Achats"), ("", "R1"), ("txt", "")]


def test_prefix_rules_in_order(spark):
    df = spark.createDataFrame(
        [("5abc", "J", "L"), ("MB12", "J", "L"), ("MK", "J", None), ("AF x", "J", "Compte"), (" 5x", "J", "L"), (None, "J", "L")],
        "EcritureLib string, JournalLib string, CompteLib string",
    )
    got = [r[0] for r in lb.prefix_label_rules(df).select("EcritureLib").collect()]
    assert got == ["J", "FACTURE COUPA", "FACTURE COUPA", "DEPRECIATION DECompte", " 5x", None]


def test_large_code_maps_are_joined(spark):
    from grandlivre.operators import lookups as lk

    # Made-up journal map larger than the literal bound used here.
    journals = spark.createDataFrame([(f"C{i}", f"Label {i}", i) for i in range(50)] + [("C1", None, 99)], "journal_code string, journal_label string, row_no bigint")
    table = lk.journal_table(journals)
    small = lk.literal_or_table(table, "journal_code", "journal_label", max_entries=100)
    large = lk.literal_or_table(table, "journal_code", "journal_label", max_entries=10)
    df = spark.createDataFrame([("C2",), ("C1",), ("X",), (None,)], "JournalLib string")
    for mapping in (small, large):
        got = sorted((r[0] or "") for r in lk.replace_by(df, mapping, "JournalLib").collect())
        assert got == ["", "C1", "Label 2", "X"]


def test_long_rule_tables_work_on_batches_like_rule_by_rule(spark, monkeypatch, capsys, tmp_path):
    rules = [("Rent", "Loyer"), ("Loyer b", "B"), ("é", "e"), ("\n", " "), ("aa", "a"), ("Tax", "")]
    table = [gl.Rule("translate", "EcritureLib", i, p, r, False) for i, (p, r) in enumerate(rules)]
    table += [gl.Rule("translate", "EcritureLib", 10 + i, p, r, False, g) for i, (p, r, g) in enumerate([("a", "b", "x"), ("b", "c", "x"), ("c", "a", "y"), ("e", "é", "y")])]
    table += [gl.Rule("translate", "EcritureLib", 20, "B.", "$0!", True), gl.Rule("translate", "EcritureLib", 21, "!", "?", False)]
    table += [gl.Rule("translate", "EcritureLib", 30 + i, f"unused {i}", "", False) for i in range(20)]
    texts = ["Rent b", "Rent", "aaaa", "", None, "é\nTa", "x", "ab", "bc", "Rent", "BTaxB", "二", "\x00"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, EcritureLib string").repartition(2)
    # Bytes that are no text: one of them is the byte that joins the texts of a batch.
    spark.sql("SELECT -1 AS i, x'52656E74FF52656E742062' AS EcritureLib").write.parquet(f"{tmp_path}/broken")
    broken = spark.read.schema(df.schema).parquet(f"{tmp_path}/broken")
    assert broken.select(F.hex("EcritureLib")).first()[0] == "52656E74FF52656E742062"
    got = {}
    for least in (1, 10**6):
        monkeypatch.setattr(gl, "BATCH_RULES", least)
        done = gl.glossary_stages(df.union(broken), table, "translate", ["EcritureLib"])
        done.explain()
        assert ("ArrowEvalPython" in capsys.readouterr().out) == (least == 1)
        got[least] = sorted(tuple(r) for r in done.select("i", F.hex("EcritureLib")).collect())
    assert got[1] == got[10**6]


def test_simple_expressions_join_the_batches(spark, monkeypatch):
    rows = [("A.", "<$0", True), ("A.", "x", True), (r"Q([1-4])(.)", "T$1$2", True), (r"B\.", "b", True), ("T1", "[1]", False), ("b", "B", False)]
    steps = gl.plan_steps([gl.Rule("translate", "PieceRef", n, *row) for n, row in enumerate(rows[1:])], "translate", "PieceRef")
    assert all(gl.runs_in_batches(s) for s in steps)
    for native in (rows[0], ("^A", "x", True), ("A+", "x", True), (r"\d", "x", True), ("A|B", "x", True), ("(A)", "$2", True)):
        assert not gl.runs_in_batches(gl.Step(0, False, (gl.Rule("translate", "PieceRef", 0, *native),), (0,)))
    texts = spark.createDataFrame([(t,) for t in ["A", "A\n", "A A\U0001f600", "Q1", "Q1é Q5", "B.Bc", "", None, "AQ4A"]], "PieceRef string").coalesce(1)
    found = {}
    for limit in (1, 1000):
        monkeypatch.setattr(gl, "BATCH_RULES", limit)
        found[limit] = [r.PieceRef for r in gl.apply_steps(texts, "PieceRef", steps).collect()]
    assert found[1] == found[1000] == ["A", "A\n", "A x", "Q1", "[1]é Q5", "BBc", "", None, "x4A"]


def test_leading_space_is_unicode_white_space(spark):
    texts = [chr(c) + "a" for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    by_class = col_values(spark, texts, lambda c: F.regexp_replace(c, "(?U)^\\s+", ""))
    assert col_values(spark, texts, tx.strip_leading_space) == by_class
    texts = ["1  -_a", "12 3", "1- 2", "- 1", " 12", "٣ x", "--", "a 1", "1\n.é"]
    apart = col_values(spark, texts, lambda c: tx.strip_leading_nonword(tx.strip_leading_space(tx.strip_leading_digits(c))))
    assert col_values(spark, texts, tx.strip_leading) == apart
