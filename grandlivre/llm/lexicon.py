"""Token ids of whole texts by a word-level BPE tokenizer, through an automaton of frequent words.

Spark counts the words of all texts. The most frequent ones are compiled into a
minimal acyclic transducer: an automaton that shares the beginnings and the endings of
words and whose output, added up along a word's path, is the word's number in
alphabetical order. Numbers lead to token ids, so the automaton needs no word list.
It is stored in one file, which Spark hands to every machine; all workers of a machine
map the same file into memory.

A task walks all words of many texts through the automaton at once, one letter at a
time. Words that it doesn't know go to the tokenizer itself, which merges them exactly;
a worker keeps their ids for the next time. The lexicon's size therefore changes how fast
texts are encoded, never the ids.

Texts are cut only where the tokenizer splits them in any case: at white space, beside
digits, and between letters and other characters, as long as both sides are ASCII and no
apostrophe comes before letters. Texts that hold the name of a special token are encoded
whole.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grandlivre.llm.arrow_text import slices
from grandlivre.llm.tables import ready, text_of, written

#: Words in the lexicon, and the most letters of one in bytes.
LEXICON_WORDS = 100_000
WORD_BYTES = 32
#: Unknown words whose ids a worker keeps before it starts anew.
KEPT_WORDS = 200_000

# Kinds of bytes: white space, letters, digits, apostrophe, other ASCII characters, parts of other characters.
_SPACE, _LETTER, _DIGIT, _APOSTROPHE, _OTHER, _WIDE = range(6)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[128:] = _WIDE
_KIND[list(b" \t\n\x0b\x0c\r")] = _SPACE
_KIND[list(range(65, 91)) + list(range(97, 123))] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[39] = _APOSTROPHE
# Whether the tokenizer always splits between two kinds.
_SPLITS = np.zeros((6, 6), bool)
_SPLITS[_SPACE, :] = _SPLITS[:, _SPACE] = True
_SPLITS[_DIGIT, :_WIDE] = _SPLITS[:_WIDE, _DIGIT] = True
_SPLITS[_LETTER, [_APOSTROPHE, _OTHER]] = True
_SPLITS[_OTHER, _LETTER] = True


class Transducer:
    """A minimal acyclic automaton over bytes that numbers its words in order.

    ``move[state, letter]`` is the next state and ``gain[state, letter]`` what the step
    adds to the number; state 0 is the dead end and ``ends`` marks where words end.
    """

    def __init__(self, letter: np.ndarray, move: np.ndarray, gain: np.ndarray, ends: np.ndarray) -> None:
        self.letter, self.move, self.gain, self.ends = letter, move, gain, ends

    @classmethod
    def compile(cls, words: list[bytes]) -> Transducer:
        """Build it from distinct words in byte order; equal endings become one state as soon as they are complete."""
        letters = sorted({b for w in words for b in w})
        shared: dict[tuple, int] = {}
        states: list[tuple] = [(False, ())]
        sizes = [0]
        path: list[list] = [[False, []]]  # open states of the word before: is a word's end, steps taken

        def close(depth: int) -> None:
            while len(path) > depth:
                end, steps = path.pop()
                key = (end, tuple(steps))
                state = shared.get(key)
                if state is None:
                    state = shared[key] = len(states)
                    states.append(key)
                    sizes.append(end + sum(sizes[target] for _, target in steps))
                if path:
                    path[-1][1][-1] = (path[-1][1][-1][0], state)

        before = b""
        for word in words:
            same = len(os.path.commonprefix([before, word]))
            close(same + 1)
            for byte in word[same:]:
                path[-1][1].append((byte, 0))
                path.append([False, []])
            path[-1][0] = True
            before = word
        close(0)
        place = {byte: n for n, byte in enumerate(letters, 1)}
        letter = np.zeros(256, np.uint8)
        letter[letters] = np.arange(1, len(letters) + 1)
        move = np.zeros((len(states), len(letters) + 1), np.int32)
        gain = np.zeros_like(move)
        for state, (end, steps) in enumerate(states):
            passed = int(end)
            for byte, target in steps:
                move[state, place[byte]] = target
                gain[state, place[byte]] = passed
                passed += sizes[target]
        return cls(letter, move, gain, np.array([end for end, _ in states]))

    def numbers(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each word ``data[begin:end]``, -1 for unknown ones."""
        found = np.full(len(begin), -1, np.int64)
        word = np.flatnonzero(end - begin <= WORD_BYTES)
        at, last = begin[word], end[word]
        state = np.full(len(word), len(self.ends) - 1, np.int32)
        number = np.zeros(len(word), np.int64)
        step, width = self.move.reshape(-1), self.move.shape[1]
        gain = self.gain.reshape(-1)
        while len(word):
            edge = state.astype(np.int64) * width + self.letter[data[at]]
            state = step[edge]
            number += gain[edge]
            at = at + 1
            over = at == last
            done = over & self.ends[state]
            found[word[done]] = number[done]
            going = ~over & (state > 0)
            word, at, last, state, number = word[going], at[going], last[going], state[going], number[going]
        return found


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces of texts begin and end, and for each text the number of the first of its pieces."""
    kind = _KIND[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = _SPLITS[kind[:-1], kind[1:]]
    cut[starts] = True
    begin = np.flatnonzero(cut[:-1])
    end = np.append(begin[1:], len(data))
    visible = kind[begin] != _SPACE if len(data) else np.zeros(0, bool)
    begin, end = begin[visible], end[visible]
    return begin, end, np.searchsorted(begin, starts)


def _lower(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, unless an accent may follow that changes the letter."""
    capital = (data >= 65) & (data <= 90)
    capital[:-1] &= data[1:] < 128
    return np.where(capital, data | 32, data).astype(np.uint8)


def _many(starts: np.ndarray, ids: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of numbered items one after the other, and how many each has."""
    length = starts[items + 1] - starts[items]
    stop = np.cumsum(length)
    return ids[np.repeat(starts[items] - (stop - length), length) + np.arange(length.sum())], length


def load_tokenizer(path: str):
    """The tokenizer of a file, with truncation and padding off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def compile_lexicon(words: Iterable[str], tokenizer, path: str) -> None:
    """Write the automaton of ``words`` and their token ids to ``path``."""
    known = sorted({w.encode() for w in words} - {b""})
    automaton = Transducer.compile(known)
    ids = [e.ids for e in tokenizer.encode_batch([w.decode() for w in known], add_special_tokens=False)]
    arrays = {
        "letter": automaton.letter,
        "move": automaton.move,
        "gain": automaton.gain,
        "ends": automaton.ends,
        "starts": np.cumsum([0] + [len(i) for i in ids]),
        "ids": np.array([i for word in ids for i in word], np.int32),
    }
    with open(path, "wb") as file:
        for array in arrays.values():
            np.save(file, array)


def _mapped(path: str) -> list[np.ndarray]:
    """The arrays of a lexicon file, mapped into memory."""
    arrays = []
    with open(path, "rb") as file:
        while file.tell() < os.path.getsize(path):
            np.lib.format.read_magic(file)
            shape, _, dtype = np.lib.format.read_array_header_1_0(file)
            size = int(np.prod(shape)) * dtype.itemsize
            arrays.append(np.memmap(path, dtype, "r", file.tell(), shape) if size else np.zeros(shape, dtype))
            file.seek(size, os.SEEK_CUR)
    return arrays


class LexiconEncoder:
    """Encodes texts by a lexicon file and merges the words that it lacks."""

    def __init__(self, tokenizer_path: str, lexicon_path: str) -> None:
        self.tokenizer = load_tokenizer(tokenizer_path)
        *automaton, self.starts, self.ids = _mapped(lexicon_path)
        self.automaton = Transducer(*automaton)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merged: dict[bytes, list[int]] = {}

    def _unknown(self, words: list[bytes]) -> list[list[int]]:
        if len(self.merged) > KEPT_WORDS:
            self.merged.clear()
        new = list({w for w in words if w not in self.merged})
        if new:
            found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
            self.merged.update(zip(new, (e.ids for e in found)))
        return [self.merged[w] for w in words]

    def _cut(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = _lower(data)
        begin, end, first = _words(data, starts)
        number = self.automaton.numbers(data, begin, end)
        missing = np.flatnonzero(number < 0)
        raw = data.tobytes()
        merged = self._unknown([raw[a:b] for a, b in zip(begin[missing].tolist(), end[missing].tolist())])
        number[missing] = len(self.starts) - 1 + np.arange(len(missing))
        more = np.array([i for ids in merged for i in ids], np.int32)
        starts_of = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(i) for i in merged], dtype=np.int64)])
        ids, length = _many(starts_of, np.concatenate([self.ids, more]), number)
        return ids, np.concatenate([[0], np.cumsum(length)])[first]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text."""
        whole = np.zeros(len(texts), bool)
        for name in self.special:
            whole |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        ids, lengths = [], []
        for row, end, data, starts in slices(pc.if_else(pa.array(whole), "", texts)):
            found, first = self._cut(data, starts)
            own = np.diff(first)
            for n in np.flatnonzero(whole[row:end]):
                exact = self.tokenizer.encode(texts[row + int(n)].as_py(), add_special_tokens=False).ids
                at = int(own[:n].sum())
                found = np.concatenate([found[:at], np.array(exact, np.int32), found[at:]])
                own[n] = len(exact)
            ids.append(found)
            lengths.append(own)
        offsets = np.concatenate([[0], *lengths]).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str, lexicon_path: str) -> LexiconEncoder:
    return LexiconEncoder(tokenizer_path, lexicon_path)


@lru_cache(maxsize=1)
def _names(path: str):
    """The tokenizer, and the text of each token by id if decoding just joins them by spaces."""
    tokenizer = load_tokenizer(path)
    if tokenizer.decoder is not None:
        return tokenizer, None
    size = max(tokenizer.get_vocab().values()) + 1
    return tokenizer, pa.array([tokenizer.id_to_token(n) for n in range(size)], pa.large_string())


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> DataFrame:
    """The most frequent runs of letters of all texts, in lower case: at most ``most``, all those above one frequency.

    The frequency is read off a count of the counts, so no task sorts or sends more
    words than are kept in the end.
    """
    runs = F.split(F.lower(text_of(docs)), r"[\x00-`{-\x7f]+")
    words = docs.select(F.explode(runs).alias("word")).where((F.col("word") != "") & (F.octet_length("word") <= WORD_BYTES))
    counts = written(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "word-counts")
    above = Window.orderBy(F.col("n").desc())
    levels = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).select("n", F.sum("words").over(above).alias("kept"))
    least = levels.where(F.col("kept") <= most).agg(F.min("n")).first()[0]
    return counts.where(F.col("n") >= F.lit(least))


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Token ids of every text: ``key`` and ``ids``, as the tokenizer gives them without special tokens around.

    ``tokenizer`` is a file that every executor can read. A null text is empty and has no
    ids. Rows with equal or null keys are encoded each on their own; other columns are
    ignored.
    """
    spark = docs.sparkSession
    ready(spark)
    words = [w for w, _ in frequent_words(docs, lexicon_words).collect()]
    common = [chr(c) for c in range(33, 127)]  # digits and punctuation
    folder = tempfile.mkdtemp(prefix="grandlivre-lexicon-")
    name = f"{os.path.basename(folder)}.bin"
    compile_lexicon(words + common, load_tokenizer(tokenizer), os.path.join(folder, name))
    spark.sparkContext.addFile(os.path.join(folder, name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, SparkFiles.get(name))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[key], encoder.encode(batch["text"])], [key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text_of(docs).alias("text")).mapInArrow(run, f"`{key}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that the tokenizer makes of ``ids``; special tokens stay."""
    ready(encoded.sparkSession)
    columns = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, names = _names(tokenizer)
        for batch in batches:
            ids = batch["ids"]
            if names is None:
                texts = pa.array(whole.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
            else:
                lists = pa.ListArray.from_arrays(ids.offsets, names.take(ids.values))
                texts = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*columns, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{fields}, decoded string")
