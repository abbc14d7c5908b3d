"""The lexicon encoder against the tokenizer itself. The texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from grandlivre.llm import lexicon as lx

ODD = [
    None,
    "",
    " \n\t",
    "Don't say 'tis 12,345.67 -- ,'s ''ll x'sally I'LL 'S!",
    "H̱ ẖ Å ≠ ≮ İstanbul ΟΔΟΣ ẞ ﬁ é ́x",
    "a\x1cb\xa0c d\x85e \x00 \x7f ²3½ 1² ٣",
    "before<|endoftext|>After, <|startoftext|> <|endoftext|",
    "日本語テスト 😀😀! naïve ÉTÉ",
    "x" * 3000 + "'" * 50 + "9" * 40,
]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_automaton_numbers_words_in_order_and_shares_endings():
    words = sorted({b"a", b"talking", b"walking", b"walked", b"talked", b"talk", b"walk"} | {f"{n}ing".encode() for n in range(500)})
    automaton = lx.Transducer.compile(words)
    asked = words + [b"b", b"walkin", b"walkings", b"ing"]
    ends = np.cumsum([len(w) for w in asked])
    found = automaton.numbers(np.frombuffer(b"".join(asked), np.uint8), np.append(0, ends[:-1]), ends)
    assert found.tolist() == list(range(len(words))) + [-1] * 4
    assert len(automaton.ends) < 150


def test_encoding_and_decoding_equal_the_tokenizer(spark):
    rng = random.Random(1)
    words = ["The", "cat's", "sat", "on", "Été", "42", "end.", "(see", "e.g.)", "unheardofword"]
    texts = ODD + ["".join(rng.choice(words) + rng.choice([" ", "\n", "  ", "-"]) for _ in range(200)) for _ in range(40)]
    df = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], "doc_id bigint, text string, ids int").repartition(3)
    got = lx.decode_ids(lx.encode_texts(df, tokenizer_path(), lexicon_words=8), tokenizer_path()).collect()
    exact = lx.load_tokenizer(tokenizer_path())
    assert len(got) == len(texts)
    for row in got:
        ids = exact.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, texts[row.doc_id]
        assert row.decoded == exact.decode(ids, skip_special_tokens=False)
    assert lx.encode_texts(df.limit(0), tokenizer_path()).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("aAsSt'̸́<=1.,! \n"), st.characters(exclude_categories=["Cs"])), max_size=30), max_size=4))
def test_any_text_encodes_alike(tmp_path_factory, texts):
    import pyarrow as pa

    path = str(tmp_path_factory.getbasetemp() / "lexicon.bin")
    if not os.path.exists(path):
        lx.compile_lexicon(["a", "as", "st", "'", ".", "1"], lx.load_tokenizer(tokenizer_path()), path)
    encoder = lx._encoder(tokenizer_path(), path)
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == want
