"""Collocations against plain counts of all phrases. The texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from grandlivre.llm import phrases as ph


def plain(docs, least, top):
    """Ranked phrases by counting every run of one to five words."""
    runs, words = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            for k in range(1, 6):
                runs.update((lang, tuple(w[i : i + k])) for i in range(len(w) - k + 1))
    frequent = {p: a for p, a in runs.items() if a >= least and len(p[1]) > 1}
    absorbed = set()
    for (lang, p), a in frequent.items():
        for i in range(len(p)):
            for j in range(i + 2, len(p) + 1):
                if j - i < len(p) and a >= runs[lang, p[i:j]]:
                    absorbed.add((lang, p[i:j]))
    out = {}
    for (lang, p), a in frequent.items():
        if (lang, p) not in absorbed:
            cuts = [(1000 * a * words[lang] // (runs[lang, p[:k]] * runs[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), runs[lang, p[:k]], runs[lang, p[k:]]))
    return {
        (lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(3)
    words = ["the", "The", "old", "oak", "tree", "é", "Été", "of", "x\x1cy", "日本", "a\xa0b"]
    fixed = ["new york city hall clock", "Old oak  tree", "of the\told"]
    joiners = [" ", "  ", "\t", ", ", ". ", "\n", " ! "]
    docs = [(rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(words + fixed) + rng.choice(joiners[:1] * 6 + joiners) for _ in range(40))) for _ in range(300)]
    docs += [("en", None), ("en", ""), ("de", " .,"), ("fr", "new york city hall clock " * 300)] + docs[:5]
    df = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, words int").repartition(3)
    for least, top in ((5, 10_000), (30, 25)):
        got = {tuple(r) for r in ph.collocations(df, least, top).collect()}
        assert got == plain(docs, least, top)


def test_full_bitmap_changes_nothing(spark, monkeypatch):
    docs = [("en", "red apple green pear red apple " * 4), ("en", "red pear, green apple")]
    df = spark.createDataFrame(docs, "lang string, text string")
    want = {tuple(r) for r in ph.collocations(df, 2).collect()}
    monkeypatch.setattr(ph, "_bitmap", lambda counts, least: __import__("numpy").full(4096, 255, "uint8"))
    assert {tuple(r) for r in ph.collocations(df, 2).collect()} == want == plain(docs, 2, 2000)


def test_no_documents(spark):
    assert ph.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
