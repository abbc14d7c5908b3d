"""Find benchmark items that leaked into documents, with a few changed characters.

An item may differ from a passage by an error budget in proportion to its
length. Cut into one piece more than the budget, at least one piece must occur
unchanged. One automaton finds all pieces in a document; each hit is verified
with Myers' bit-parallel edit distance on the passage around it. Items and texts carry
the spaces around them, so that an item is found as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandlivre.llm.tables import ready

#: Benchmark text that one pass over the documents looks for; more items take more passes.
BLOCK_CHARS = 4_000_000

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def folded(text: str | None) -> str:
    """Lower-case letters and digits with single spaces between words, one character per UTF-8 byte."""
    return b" ".join((text or "").encode("utf-8", "replace").translate(_FOLD).split()).decode("latin-1")


def best_match(item: str, text: str, budget: int) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any passage of ``text``, and where that passage ends."""
    at: dict[str, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = full, 0, len(item)
    best = (budget + 1, -1)
    for end, c in enumerate(text, 1):
        equal = at.get(c, 0)
        vertical = equal | minus
        equal |= (((equal & plus) + plus) ^ plus) & full
        up, down = minus | ~(equal | plus) & full, plus & equal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if distance < best[0]:
            best = (distance, end)
            if not distance:
                break
    return best


class Finder:
    """Looks for all items of one block at once."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float) -> None:
        import ahocorasick

        self.items = [(item_id, f" {text} ", int(len(text) * error_rate)) for item_id, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            edges = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(edges, edges[1:]):
                places.setdefault(text[a:b], []).append((n, a))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """Item, distance and end of its best passage for each item within its budget."""
        text = f" {text} "
        found: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, (size, where) in self.pieces.iter(text):
            for n, offset in where:
                start = last + 1 - size - offset
                _, item, budget = self.items[n]
                # Hits of one passage shift its start by the budget at most.
                if found.get(n, (1,))[0] == 0 or (n, start) in tried:
                    continue
                tried.add((n, start))
                a = max(0, start - budget)
                distance, end = best_match(item, text[a : start + len(item) + budget], budget)
                if distance <= budget and distance < found.get(n, (budget + 1,))[0]:
                    found[n] = (distance, a + end)
        # The passage ends before the space that follows it; the text itself begins after the first space.
        return [(self.items[n][0], distance, end - 1 - (text[end - 1] == " ")) for n, (distance, end) in found.items()]


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items' folded texts, in blocks of bounded size; items without letters or digits match nothing."""
    block, size = [], 0
    for row in benchmark.select("item_id", F.col("text").cast("string").alias("text")).distinct().toLocalIterator():
        text = folded(row["text"])
        if text:
            block.append((row["item_id"], text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """Benchmark items that occur in documents, up to ``error_rate`` edits per character.

    Case, punctuation and white space don't count. Needs ``doc_id`` and
    ``text``, and ``item_id`` and ``text`` of the benchmark; other columns are
    ignored. Returns one row per document row and item: doc_id, item_id,
    distance, end_char (end of the best passage in the folded text). Null and
    empty texts match nothing, an empty table on either side gives no rows,
    repeated rows are reported as often as they occur, and items that are
    shorter than 1 / ``error_rate`` must occur unchanged. Items are found as whole
    words: letters that run on before or behind a passage count as an edit.
    """
    ready(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for block in benchmark_blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], block: list = block) -> Iterator[pa.RecordBatch]:
            finder = Finder(block, error_rate) if block else None
            for batch in batches:
                rows = [(d.as_py(), *hit) for d, t in zip(*batch.columns) for hit in (finder.search(folded(t.as_py())) if finder else ())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int64()))], names=["doc_id", "item_id", "distance", "end_char"])

        part = texts.mapInArrow(search, "doc_id long, item_id long, distance int, end_char long")
        found = part if found is None else found.unionByName(part)
    return found
