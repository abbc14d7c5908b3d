"""Token ids of whole texts by a byte-level BPE tokenizer file.

Most words of a corpus repeat, so each worker keeps the ids of the words it
has met and hands only new ones to the tokenizer. Texts are cut where a run of
white space begins and before the last space of a run: the tokenizer's own
splitting never joins characters across these places.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

#: Beyond this many words, a worker forgets those that it met only once, which bounds its memory.
KNOWN_WORDS = 400_000
# \x1c-\x1f are white space to Python alone, not to tokenizers.
_CUT = re.compile(r" ?(?:\S|[\x1c-\x1f])+|(?:(?![\x1c-\x1f])\s)+(?!\S|[\x1c-\x1f])|(?:(?![\x1c-\x1f])\s)+")
_FAST_CUT = re.compile(r" ?\S+|\s+(?!\S)|\s+")
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


class _Numbers(dict):
    """Numbers words in the order they are first asked for."""

    def __init__(self, known: Iterable[tuple[str, int]] = ()) -> None:
        super().__init__(known)
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = n = len(self)
        return n


class WordCachedEncoder:
    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.numbers = _Numbers()
        self.ids = np.zeros(0, np.uint32)
        self.start = np.zeros(1, np.int64)
        self.again = np.zeros(0, bool)  # words met in more than one call since the last clearing

    def _forget(self) -> None:
        """Keep the words that were met again, or none if they are too many."""
        keep = np.flatnonzero(self.again)
        if len(keep) > KNOWN_WORDS // 2:
            keep = keep[:0]
        words = list(self.numbers)
        self.numbers = _Numbers((words[k], n) for n, k in enumerate(keep.tolist()))
        lengths = self.start[keep + 1] - self.start[keep]
        self.ids = self._ids_of(keep)
        self.start = np.concatenate([[0], np.cumsum(lengths)])
        self.again = np.zeros(len(keep), bool)

    def _learn(self) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(self.numbers.new, add_special_tokens=False)]
        self.numbers.new = []
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))])
        self.again = np.concatenate([self.again, np.zeros(len(found), bool)])

    def _ids_of(self, words: np.ndarray) -> np.ndarray:
        """Ids of numbered words, one after the other."""
        begin = self.start[words]
        length = self.start[words + 1] - begin
        end = np.cumsum(length)
        return self.ids[np.repeat(begin - (end - length), length) + np.arange(length.sum())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as unsigned 32-bit arrays."""
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        look = self.numbers.__getitem__
        words = []
        for text in texts:
            cut = _CUT if _SEPARATORS.search(text) else _FAST_CUT
            parts = cut.findall(text)
            words.append(np.fromiter(map(look, parts), np.int64, len(parts)))
        for w in words:
            self.again[w[w < len(self.again)]] = True
        if self.numbers.new:
            self._learn()
        return [self._ids_of(w) for w in words]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordCachedEncoder:
    """One encoder for each worker process and tokenizer file."""
    return WordCachedEncoder(path)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
