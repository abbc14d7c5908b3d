"""Untranslated phrases against plain counts over every phrase of every line."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import regex

from grandlivre import queries
from grandlivre.operators.untranslated import untranslated_phrases
from grandlivre.scratch import stored
from grandlivre.session import new_work_dir, ship_package


def phrases(text: str) -> set[str]:
    found = set()
    for run in regex.findall(r"\p{L}++(?: \p{L}++)*+", text):
        words = run.split(" ")
        found |= {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)}
    return found


def plain(lines: list[tuple[str, str, str]], one_in: int = 1000) -> set[tuple[str, str, int]]:
    """Expected rows for ``(column, text, translation)`` of every line."""
    total, counts = Counter(), Counter()
    for column, text, translation in lines:
        total[column] += 1
        counts.update((column, p) for p in phrases(text) & phrases(translation))
    frequent = {k: n for k, n in counts.items() if n * one_in >= total[k[0]]}
    inside = {(c, part, n) for (c, p), n in frequent.items() for part in phrases(p) - {p}}
    return {(c, p, n) for (c, p), n in frequent.items()} - inside


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_phrases_of_the_ledger(spark, folder, request):
    path = request.getfixturevalue(folder)
    sources = queries._labels_from_posted(spark, path).collect()
    translated = {r["line_id"]: r for r in queries.glossary_stages(spark, path).collect()}
    lines = [(c, r[c], translated[r["line_id"]][c]) for r in sources for c in queries.LABELS if r[c] is not None]
    got = [tuple(r) for r in queries.untranslated_phrases(spark, path).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(lines) and got


def test_long_and_odd_phrases(spark):
    # Made-up texts: a long notice that is cut at different places, double spaces, signs and other scripts.
    ship_package(spark)
    rng = random.Random(5)
    notice = [f"{a}{b}" for a in "abcdef" for b in "uvwxyz"] + ["é", "счёт", "𝒳"]
    rows = []
    for n in range(120):
        start = rng.randrange(6)
        text = rng.choice([" ", "  ", "-", " & ", "1 "]).join([" ".join(notice[start : start + rng.randrange(1, 40)]), "au av", "au av"])
        rows.append((rng.choice(["A", "B"]), text, text.replace("bw", rng.choice(["bw", "x y"]))))
    rows += [("A", "", ""), ("A", " 12 ", " 12 "), ("C", "--", "--")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "target_column string, source_text string, translated string, lines bigint")

    def store(table, name):
        return stored(table, new_work_dir(spark, name))

    got = [tuple(r) for r in untranslated_phrases(df, store, one_in=10).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 10)
    assert max(len(p.split(" ")) for _, p, _ in got) > 16
    assert untranslated_phrases(df.limit(0), store).count() == 0
