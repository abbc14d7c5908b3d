"""The corpus operators on small tables that the tests make up, against plain Python statements of the same results."""

from __future__ import annotations

import hashlib
import math
import os
import random
import textwrap
import zlib
from collections import Counter
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

from grandlivre.llm import packing
from grandlivre.llm.components import components
from grandlivre.llm.decontaminate import best_match, folded, leaks
from grandlivre.llm.exact_dedup import exact_duplicates
from grandlivre.llm.language import identify
from grandlivre.llm.licences import TEMPLATES, licence_statements
from grandlivre.llm.line_templates import drop_recurring_lines
from grandlivre.llm.near_dedup import near_duplicates
from grandlivre.llm.ngram_model import score_documents
from grandlivre.llm.packing import best_fit_plan, pack
from grandlivre.llm.tables import ready
from grandlivre.llm.token_counts import token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, digest string, n long"
SPACES = " \t\n\x0b\f\r"


def made_up_rows() -> list[tuple]:
    """Invented documents: random words, copies, near copies, and awkward texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts: list[str | None] = [None, "", " \t\n", "Une", "une", "a b c d", "A  b\tc d", "ÉTÉ été x", "x" * 3000, text(6000), "<|endoftext|> a\x1c b   c\r\n\n  d"]
    for _ in range(12):
        base = text(120)
        texts += [base, base, base.replace(" ", "\n", 5)]
        for _ in range(6):
            words = base.split()
            for _ in range(rng.randint(1, 6)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return [(k * 3 % 1009, t, "en", "s", 1, 7, "clash", 9) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_docs(spark, rows):
    """With a null id and repeated rows."""
    return spark.createDataFrame([*rows[:15], *rows[9:13], (None, "a b c d", None, None, None, None, None, None), (None,) * 8], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def best_fit(sizes: list[int], room: int) -> list[int]:
    """Room left in each bin when items, largest first, go into the fullest bin that takes them."""
    bins: list[int] = []
    for size in sorted(sizes, reverse=True):
        at = min((k for k, left in enumerate(bins) if left >= size), key=bins.__getitem__, default=len(bins))
        bins[at:] = bins[at:] or [room]
        bins[at] -= size
    return sorted(bins)


def test_packing_is_a_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = {}
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        edges = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            want[doc_id, k] = (a, b - a, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[a:b])))
    packed = pack(docs.coalesce(1)).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in packed} == want and len(packed) == len(want)
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert ends[:-1] == [a for a, _ in sorted(parts)] and ends[-1] <= 1024
    assert sorted(1024 - sum(n for _, n in parts) for parts in sequences.values()) == best_fit([n for _, n, _ in want.values()], 1024)


@pytest.mark.parametrize("copies", [0, 400])
def test_packing_merges_bins_of_many_tasks(spark, monkeypatch, copies):
    """Bins merged over several rounds need hardly more sequences than all pieces at once, also when many can't fill up."""
    monkeypatch.setattr(packing, "FAN_IN", 2)
    rng = random.Random(6)
    words = [int(1000 * rng.random() ** 3) for _ in range(1200)] + [600] * copies
    rng.shuffle(words)
    docs = spark.createDataFrame([(n, " the" * w) for n, w in enumerate(words)], "doc_id long, text string").repartition(16, "doc_id")
    packed = pack(docs).collect()
    assert sorted(r["doc_id"] for r in packed) == list(range(len(words)))
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert ends[:-1] == [a for a, _ in sorted(parts)] and ends[-1] <= 1024
    assert len(sequences) <= 1.01 * len(best_fit([r["length"] for r in packed], 1024)) + 1


def test_packing_plan_stays_small():
    """Millions of pieces too long to pair up need no more steps than a few."""
    rng = random.Random(4)
    counts = {n: rng.randint(1, 4) for n in range(1, 1025)} | {600: 5_000_000_000}
    plan = best_fit_plan(counts, 1024)
    assert len(plan) < 20_000 and max(first for _, _, first, _, _ in plan) < sum(counts.values())


def test_exact_duplicates(docs, rows):
    bare = {r[0]: "".join(c for c in r[1] or "" if c not in SPACES) for r in rows}
    size = {r[0]: len(r[1] or "") for r in rows}
    found = by_id(exact_duplicates(docs, runs=5, fan_in=2))
    assert len(found) == len(rows)
    for doc_id, text in bare.items():
        same = [d for d, t in bare.items() if t == text]
        keep = min(same, key=lambda d: (-size[d], d))
        r = found[doc_id]
        assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (keep, len(same), keep == doc_id, hashlib.sha256(text.encode()).hexdigest())


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs, rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    part = {d: d for d in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {d: low if p == high else p for d, p in part.items()}
    found = by_id(near_duplicates(docs))
    assert {d: (r["n_shingles"], r["component_id"], r["kept"]) for d, r in found.items()} == {d: (len(sets[d]), part[d], part[d] == d) for d in sets}


def test_near_duplicates_within_one_large_family(spark):
    """Invented variants of one short text: many are too far from most others, and links run across them."""
    rng = random.Random(8)
    base = [f"w{k}" for k in range(70)]
    texts = []
    for _ in range(160):
        words = list(base)
        for _ in range(rng.randint(1, 5)):
            words[rng.randrange(70)] = rng.choice("abc")
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(66)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = [x if g == y else g for g in group]
    found = by_id(near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[k]["component_id"] for k in range(len(texts))] == group
    assert len(set(group)) > 5


def test_components_of_a_long_chain(spark):
    ready(spark)
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(chain.unionByName(spark.createDataFrame([(1000, 1001)], "a long, b long"))).collect()
    assert {(r["node"], r["component_id"]) for r in found} == {(k, 1) for k in range(1, 301)} | {(1000, 1000), (1001, 1000)}


def test_token_counts_for_every_limit(docs):
    pieces = pack(docs).groupBy("doc_id").agg((F.sum("length") - 1).alias("n")).collect()
    lengths = [r["n"] for r in pieces]
    for r in token_counts(docs).collect():
        limit = r["n_tokens"]
        within = [n for n in lengths if n <= limit]
        assert (r["n_docs"], r["docs_within"], r["docs_beyond"]) == (lengths.count(limit), len(within), len(lengths) - len(within))
        assert (r["tokens_within"], r["truncated_tokens"], r["total_tokens"]) == (sum(within), sum(min(n, limit) for n in lengths), sum(lengths))


def edit_distance_to_any_part(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(200):
        item, text = ("".join(rng.choices("ab c", k=rng.randint(1, 80))) for _ in range(2))
        assert best_match(item, text, len(item))[0] == edit_distance_to_any_part(item, text)


def test_leaks_with_edits(spark, rows):
    item = rows[20][1]  # 120 words
    changed = item.upper().replace(" ", ",  ", 30)
    edited = item[:50] + "zz" + item[53:200] + item[201:]
    docs = spark.createDataFrame([(1, f"before {changed} after"), (2, f"before {edited} after"), (3, item[: len(item) // 2]), (4, None), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, " . ")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 10), (2, 10)} and found[1, 10] == 0 and found[2, 10] == edit_distance_to_any_part(folded(item), folded(edited))
    assert leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_whole_words(spark):
    docs = [(1, "A party in the heart of town"), (2, "The art of war"), (3, "art"), (4, "state of the ART!"), (5, "arts and parts")]
    benchmark = spark.createDataFrame([(10, "art")], "item_id long, text string")
    found = {r["doc_id"]: r["end_char"] for r in leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert found == {2: len("the art"), 3: len("art"), 4: len("state of the art")}


def test_leaks_equal_comparing_every_item_with_every_text(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abc", k=rng.randint(1, 4)))
    items = [(k, " ".join(word() for _ in range(rng.randint(1, 14)))) for k in range(25)]
    docs = []
    for k in range(60):
        passage = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 3)):
            passage[rng.randrange(len(passage))] = rng.choice("abc ")
        docs.append((k, f"{word()} {''.join(passage)} {word()}"))
    found = leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 0.1).collect()
    expected = set()
    for d, text in docs:
        for i, item in items:
            distance = edit_distance_to_any_part(f" {folded(item)} ", f" {folded(text)} ")
            if distance <= int(len(folded(item)) * 0.1):
                expected.add((d, i, distance))
    assert {(r["doc_id"], r["item_id"], r["distance"]) for r in found} == expected and len(expected) > 30


def test_languages(spark):
    en, fr = "the cat and the dog went to the house with their friends", "le chat et le chien sont dans la maison avec leurs amis"
    rows = [(k, en if k % 2 else fr, "en-GB" if k % 2 else "fr", "a.co.uk" if k % 2 else "b.fr") for k in range(60)]
    rows += [(100, fr, None, None), (101, en, "xx-invalid-", "new.org"), (102, "12 34 !", "en", "a.co.uk"), (103, None, "fr", "b.fr")]
    found = by_id(identify(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert all(found[k]["language"] == ("en" if k % 2 else "fr") and found[k]["kept"] for k in range(60))
    assert (found[100]["language"], found[101]["language"]) == ("fr", "en")
    assert not found[102]["kept"] and not found[103]["kept"]


def test_rare_languages_of_a_large_table(spark):
    en, de = "the cat and the dog went to the house with their friends ", "der Hund und die Katze gehen mit ihren Freunden nach Hause "
    rows = [(k, en, "en", "a.com") for k in range(2000)] + [(5000 + k, de * 5, "de", "b.de") for k in range(6)]
    found = by_id(identify(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert all(r["language"] == ("de" if k >= 5000 else "en") for k, r in found.items())


def test_licences(spark):
    docs = spark.createDataFrame([(1, "Some words here\nReleased  under the MIT License"), (2, "licensed under the apache license version 2.0"), (3, "All about the license of cars"), (4, None)], "doc_id long, text string")
    assert {(r["doc_id"], r["line"], r["licence"]) for r in licence_statements(docs).collect()} == {(1, 2, "MIT"), (2, 1, "Apache-2.0")}


def test_licences_in_wrapped_headers_paragraphs_and_full_texts(spark):
    notices = {name: text for name, text in TEMPLATES}  # the last, longest one of each licence
    header = "\n".join(f" * {line}" for line in textwrap.wrap(notices["GPL-3.0"], 60))
    full = {f.name[:-4]: f.read_text("utf-8") for f in files("grandlivre.llm").joinpath("licence_texts").iterdir()}
    mit = next(text for name, text in TEMPLATES if name == "MIT" and len(text) > 500)
    code = "\n".join(f"int value{k} = compute(value{k - 1}, {k});" for k in range(1, 400))
    docs = [
        (1, f"/* tool.c - an example\n *\n{header}\n */\n{code}"),
        (2, f"{code}\n\n# Copyright 2020 Some Author\n#\n# " + "\n# ".join(textwrap.wrap(mit, 70))),
        (3, f"We wrote this book over many years. {notices['CC-BY-4.0']} It has ten chapters about the sea."),
        (4, code),
        (5, mit[: len(mit) // 3]),
        (None, mit),
        (None, mit),
        *((100 + k, f"Preface\n\n{full[name]}") for k, name in enumerate(sorted(full))),
    ]
    found = {}
    for r in licence_statements(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        found.setdefault(r["doc_id"], []).append((r["line"], r["licence"]))
    assert found[1] == [(3, "GPL-3.0")] and found[2] == [(403, "MIT")] and found[3] == [(1, "CC-BY-4.0")] and found[None] == [(1, "MIT")]
    assert 4 not in found and 5 not in found
    for k, name in enumerate(sorted(full)):
        assert min(found[100 + k])[1] == name, (name, found[100 + k])


def test_sentences_that_begin_alike_stay_and_passages_go(spark):
    cities = "Paris Rome Bern Oslo Riga Cairo Lima Quito Accra Delhi Hanoi Seoul".split()
    passage = " ".join(f"word{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}" for k in range(80))
    docs = [(k, f"The capital is {city}\n{k} {k + 1} 3 4\nWe saw {city} in spring {city.lower()} time") for k, city in enumerate(cities)]
    docs += [(50, f"{passage}\nfirst"), (51, f"second\n{passage}")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = by_id(drop_recurring_lines(df))
    assert [found[k]["text"] for k, _ in docs] == [text for _, text in docs[:-1]] + ["second"]
    assert by_id(drop_recurring_lines(df, passage_docs=10))[51]["text"] == docs[-1][1]


def test_context_buckets_do_not_depend_on_the_corpus():
    import numpy as np

    from grandlivre.llm.ngram_model import frequency

    assert frequency(np.array([1, 2, 3, 4, 5, 8, 9, 10**7, 10**13])).tolist() == [0, 1, 2, 2, 3, 3, 4, 24, 44]


def test_scores_beat_single_words(docs, rows):
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), None] for r in rows}
    counts = Counter(t for d, words in tokens.items() if zlib.crc32(str(d).encode()) % 7 != 2 for t in words)
    total, known = sum(counts.values()), len(counts)
    found = by_id(score_documents(docs))
    assert len(found) == len(rows)
    for d, words in tokens.items():
        r = found[d]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + known + 1)) for w in words))
        assert r["held_out"] == (zlib.crc32(str(d).encode()) % 7 == 2) and r["score"] < 0
    held = [r for r in found.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_scores_use_rare_word_sequences(spark):
    """Invented sentences that occur twice each among 2.5 million tokens."""
    sentences = [" ".join(f"w{k}x{j}" for j in range(20)) for k in range(150)]
    rows = [(k, sentences[k // 2]) for k in range(300)] + [(1000 + k, "a " * 100_000) for k in range(30)]
    found = by_id(score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)))
    held = [found[k] for k in range(300) if found[k]["held_out"] and found[k]["n_known"] == 21]
    assert found[0]["train_tokens"] > 2_000_000 and len(held) > 10
    assert all(r["score"] > r["base_score"] / 3 for r in held)


@pytest.mark.parametrize("operator", [pack, exact_duplicates, near_duplicates, token_counts, identify, licence_statements, drop_recurring_lines, score_documents])
def test_odd_rows_and_empty_tables(operator, odd_docs, empty):
    assert operator(empty).count() == 0
    rows = odd_docs.count()
    found = operator(odd_docs).count()
    if operator in (exact_duplicates, near_duplicates, identify, drop_recurring_lines, score_documents):
        assert found == rows
