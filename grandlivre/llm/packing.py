"""Pack documents into training sequences of a fixed length, with little padding.

Documents are tokenised whole; only those longer than a sequence are cut. Each task
packs its pieces into bins by best fit, largest first. Bins that are full but for a few tokens
are finished sequences. The others become items themselves: in every round fewer tasks,
each with the bins of several earlier ones, pack them by best fit again, and full ones leave.

Pieces of the same length above half a sequence may never fill up, however often they
are merged. So the rounds end when they no longer help, and the bins left are packed on the
counts of their fill levels. No task ever holds more than a block of pieces or bins.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grandlivre.llm.encoding import default_tokenizer, encoder
from grandlivre.llm.tables import BATCH_ROWS, ready, written

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Where a piece or bin lies: its bin, its offset there, and how full that bin is.
PLACE = "bin long, at long, fill long"

#: Pieces or bins that a task packs at once.
BLOCK = 1 << 16
#: Tokens that a finished sequence may lack.
SPARE = 2
#: Tasks whose bins one task of the next round merges.
FAN_IN = 8


def tokenised_pieces(docs: DataFrame, length: int, tokenizer: str, end_id: int) -> DataFrame:
    """One row per piece: where it starts in its document, its length, the CRC-32 of its ids, and its place in a bin."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows: list[tuple] = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encode([t or "" for t in part.column(1).to_pylist()]), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    first = len(ids) % length or length
                    edges = [0, *range(first, len(ids) + 1, length)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(lambda batches: packed_blocks(cut(batches), "length", length, 0), f"{PIECE}, {PLACE}")


def best_fit_plan(counts: dict[int, int], room: int) -> np.ndarray:
    """Best-fit packing, largest pieces first, of ``counts[length]`` pieces of each length.

    Each row of the result places a run of pieces of one length: length, number of the first piece, first sequence,
    pieces in each sequence, offset of the first of them. Sequences that are filled alike are handled together, so
    the number of rows depends on ``room`` and not on the number of pieces.
    """
    plan = []
    alike = defaultdict(list)  # by room left: first sequence and number of sequences
    levels = 0  # a bit for each room left that some sequences have
    sequences = 0
    for length in sorted(counts, reverse=True):
        at, count = 0, counts[length]
        while at < count:
            enough = levels >> length
            left = length + (enough & -enough).bit_length() - 1 if enough else room
            if not enough:
                fresh = -(-(count - at) // (room // length))
                alike[room].append((sequences, fresh))
                sequences += fresh
            first, n = alike[left].pop()
            # The fullest sequence stays the fullest, so it takes pieces until no other fits.
            each = min(left // length, count - at)
            used = min(n, (count - at) // each)
            plan.append((length, at, first, each, room - left))
            at += used * each
            alike[left - each * length].append((first, used))
            if used < n:
                alike[left].append((first + used, n - used))
            levels |= 1 << (left - each * length) | 1 << left
            if not alike[left]:
                levels ^= 1 << left
    return np.array(plan, np.int64).reshape(-1, 5)


def places(plan: np.ndarray, size: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and numbers within their length."""
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    # Lengths in front, then numbers: a piece belongs to the last run that doesn't start behind it.
    runs = (plan[:, 0] << 40) + plan[:, 1]
    _, first, sequence, each, offset = plan[np.searchsorted(runs, (size << 40) + number, "right") - 1].T
    further, place = np.divmod(number - first, each)
    return sequence + further, offset + place * size


def numbered(size: np.ndarray) -> np.ndarray:
    """For each length, how many equal ones stand before it."""
    order = np.argsort(size, kind="stable")
    ordered = size[order]
    number = np.empty(len(size), np.int64)
    number[order] = np.arange(len(size)) - np.searchsorted(ordered, ordered)
    return number


def packed_blocks(batches: Iterator[pa.RecordBatch], column: str, length: int, merges: int) -> Iterator[pa.RecordBatch]:
    """The rows with their places, packed block by block by the sizes in ``column``.

    Bins are numbered within the task, after its number and that of the ``merges`` before.
    """
    bins = (merges << 56) + (TaskContext.get().partitionId() << 32)
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            if sum(b.num_rows for b in held) < BLOCK:
                continue
        if not any(b.num_rows for b in held):
            continue
        block = pa.Table.from_batches(held).combine_chunks()
        held = []
        size = block[column].to_numpy()
        lengths, counts = np.unique(size, return_counts=True)
        number, at = places(best_fit_plan(dict(zip(lengths.tolist(), counts.tolist())), length), size, numbered(size))
        fill = np.bincount(number, size).astype(np.int64)
        for name, values in (("bin", bins + number), ("at", at), ("fill", fill[number])):
            block = block.append_column(name, pa.array(values))
        bins += len(fill)
        yield from block.to_batches(BATCH_ROWS)


def packed_by_counts(items: DataFrame, length: int, merges: int) -> DataFrame:
    """Places of all ``items`` (item, size), planned at once on the number of items of each size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in batches:
            size = batch.column(1).to_numpy()
            number = seen[size] + numbered(size)
            seen += np.bincount(size, minlength=length + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(size), task)), pa.array(number)], names=["item", "size", "task", "number"])

    counted = written(items.mapInArrow(count, "item long, size long, task long, number long"), "bins-left")
    counts = written(counted.groupBy("size", "task").agg(F.count(F.lit(1)).alias("n")), "fill-levels")
    plan = best_fit_plan({r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}, length)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, at = places(plan, batch.column(1).to_numpy(), batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((merges << 56) + sequence), pa.array(at)], names=["item", "sequence_id", "offset"])

    earlier = F.sum("n").over(Window.partitionBy("size").orderBy("task")) - F.col("n")
    all_numbered = counted.join(counts.select("size", "task", earlier.alias("earlier")), ["size", "task"])
    return all_numbered.select("item", "size", F.col("number") + F.col("earlier")).mapInArrow(place, "item long, sequence_id long, offset long")


def pack(docs: DataFrame, length: int = 1024, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Assign every document's pieces to sequences of at most ``length`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    A null or empty text is the single end id. Repeated rows are packed as
    often as they occur, a null doc_id stays null, and an empty table gives no
    rows.
    """
    ready(docs.sparkSession)
    pieces = written(tokenised_pieces(docs, length, tokenizer or default_tokenizer(), end_id), "pieces")

    def underfull(placed: DataFrame) -> DataFrame:
        """Bins with room left, each taken from the row at its start."""
        return placed.where((F.col("at") == 0) & (F.col("fill") < length - SPARE)).select(F.col("bin").alias("item"), F.col("fill").alias("size"))

    items, merged = underfull(pieces), []
    tasks, left = docs.rdd.getNumPartitions() // FAN_IN, items.count()
    while tasks > 1 and left:
        merges = len(merged) + 1
        blocks = items.coalesce(tasks).mapInArrow(lambda batches, merges=merges: packed_blocks(batches, "size", length, merges), f"item long, size long, {PLACE}")
        merged.append(written(blocks, "merged-bins"))
        items = underfull(merged[-1])
        before, left = left, items.count()
        tasks = tasks // FAN_IN if 2 * left < before else 0

    # From the last bins back to the first: where each one came to lie in the end.
    final = packed_by_counts(items, length, len(merged) + 1)
    sequence, offset = F.coalesce("sequence_id", "bin").alias("sequence_id"), (F.col("at") + F.coalesce("offset", F.lit(0))).alias("offset")
    for bins in reversed(merged):
        final = bins.withColumnRenamed("item", "inner").join(final, F.col("bin") == F.col("item"), "left").select(F.col("inner").alias("item"), sequence, offset)
    placed = pieces.join(written(final, "bins"), F.col("bin") == F.col("item"), "left")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", sequence, offset)
