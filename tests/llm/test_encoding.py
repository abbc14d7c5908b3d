"""Remembering and forgetting words never changes a text's token ids."""

import os

import pytest

from grandlivre.llm import encoding


@pytest.mark.parametrize("limit", [0, 6, 1000])
def test_ids_match_the_tokenizer_whatever_is_forgotten(monkeypatch: pytest.MonkeyPatch, limit: int) -> None:
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    monkeypatch.setattr(encoding, "KNOWN_WORDS", limit)
    cached = encoding.WordCachedEncoder(path)
    calls = [["the cat sat", "", "the  dog\n\n ran"], ["the cat ran off"], ["a new word", "the cat"], ["the été 12.5 cat\x1c sat "], ["the cat sat", "the dog"]]
    for texts in calls * 2:
        assert [ids.tolist() for ids in cached.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
