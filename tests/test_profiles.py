"""Both profiles and their stages, value by value, on awkward rows."""

from __future__ import annotations

import re

import pytest

from grandlivre import queries
from grandlivre.rules import starter_terms, word_pattern

from .compare import canon
from .plain_profiles import Profiles

STAGES = ["ledger_mapping", "label_translation", "label_repair", "label_trim", "label_sanitise", "audit_file_full"]


@pytest.fixture(scope="module")
def plain(odd):
    profiles = Profiles(odd)
    full = [profiles.full(source, line) for source, line in profiles.lines]
    stages = {stage: [row[stage] for row in full] for stage in STAGES}
    return {**stages, "audit_file_basic": [profiles.basic(source, line) for source, line in profiles.lines]}


@pytest.mark.parametrize("job", [*STAGES, "audit_file_basic"])
def test_stage_equals_plain_steps(spark, odd, plain, job):
    df = getattr(queries, job)(spark, odd)
    got = {(r["source"], r["line_id"]): tuple(canon(v) for v in r) for r in df.collect()}
    want = {(r["source"], r["line_id"]): tuple(canon(r[c]) if c not in ("Debit", "Credit") else f"{r[c]:.2f}" for c in df.columns) for r in plain[job]}
    assert len(got) == len(plain[job]) and got.keys() == want.keys()
    wrong = [(key, got[key], want[key]) for key in got if got[key] != want[key]]
    assert not wrong, f"{len(wrong)} of {len(got)}: {wrong[:2]}"


def test_numeric_repairs(spark, odd):
    source = {r["line_id"]: r for r in spark.read.parquet(f"{odd}/ledger_posted.parquet").select("line_id", "item_text", "doc_type", "doc_number").collect()}
    label = {r["line_id"]: r["JournalLib"] for r in queries.journal_code_lookup(spark, odd).collect()}
    for r in queries.numeric_entry_repair(spark, odd).collect():
        line, j = source[r["line_id"]], label[r["line_id"]]
        numeric = (line["item_text"] or "").isnumeric()
        assert r["without_number"] == (j if numeric else line["item_text"])
        assert r["with_number"] == ((j or "") + (line["doc_number"] or "") if numeric else line["item_text"])
    for r in queries.numeric_journal_repair(spark, odd).collect():
        j = label[r["line_id"]]
        assert r["JournalLib"] == (source[r["line_id"]]["doc_type"] if (j or "").isnumeric() else j)


def test_starter_terms_match_words_and_leave_french_alone(spark, tiny):
    terms = starter_terms()
    assert len({english for english, _ in terms}) == len(terms) > 100
    patterns = [(re.compile(word_pattern(english).replace(r"\p{L}\p{N}", r"\w")), french) for english, french in terms]

    def translate(text):
        for pattern, french in patterns:
            text = pattern.sub(french, text)
        return text

    assert translate("Travel  expenses and INVOICES for taxes, invoiced") == "frais de déplacement and facture for taxe, invoiced"
    assert [french for _, french in terms if translate(french) != french] == []
    review = queries.starter_rule_pack(spark, tiny).collect()
    assert sum(r["changed"] for r in review) > 10 and not [r for r in review if re.search(r"(?i)\binvoice\b", r["translated"])]
