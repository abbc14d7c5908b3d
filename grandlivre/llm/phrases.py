"""Phrases whose words occur together more often than their parts would by chance.

The texts of a language form a weighted graph. Its edges are the longest runs of
words, five at most, that begin at each word; punctuation and line ends cut a text
into pieces, which no run crosses. Each edge leads from the node of its first words to
that of its last ones, and its weight counts how often it occurs. Shorter runs needn't
be counted: as many words follow a node as lead on from it, so a run occurs as often as
the edges that begin with it, those cut short at the end of a piece included. The empty
run begins every edge, so its count is the number of words.

A node whose whole flow goes over one edge, or comes from one, lies on an unbranched
path. It says no more than the longer phrase around it and is merged into it.

A run can't be frequent unless all its parts are. So the texts are first read once for
each length below the longest, and the hashes of frequent runs are kept in a bitmap of
bounded size. It only cuts edges short behind their last frequent part and may let rare
ones pass, which the exact counts then drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grandlivre.llm.arrow_text import mix, slices, word_hashes
from grandlivre.llm.tables import ready, text_of, written

#: Most words of a phrase.
LONGEST = 5
#: Bits of a bitmap for each frequent run, and the most bits of one bitmap (64 MB).
BITS_EACH = 16
MOST_BITS = 1 << 29
#: Bits that one row of Spark's bitmap functions holds.
ROW_BITS = 32_768

_PIECE_END = np.zeros(256, bool)
_PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
_BETWEEN = _PIECE_END.copy()
_BETWEEN[[32, 9]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Runs:
    """Runs of words in a slice of texts: for each length, the hash of the run at each word and whether it may be frequent."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, seeds: np.ndarray, bitmaps: list[np.ndarray]) -> None:
        between = _BETWEEN[data]
        hashes, first = word_hashes(np.where(between, np.uint8(32), data), starts)
        self.text = np.repeat(np.arange(len(starts) - 1), np.diff(first))
        edge = np.zeros(len(data) + 1, bool)
        edge[starts] = True
        before = np.concatenate([[True], between[:-1]]) if len(data) else between
        after = np.concatenate([between[1:], [True]]) if len(data) else between
        self.begin = np.flatnonzero(~between & (before | edge[:-1]))
        self.end = np.flatnonzero(~between & (after | edge[1:])) + 1
        piece = np.cumsum(_PIECE_END[data])[self.begin] + self.text
        self.hash = [np.zeros(len(hashes), np.uint64), mix(hashes + seeds[self.text])]
        self.may = [np.ones(len(hashes), bool)]
        for length in range(1, len(bitmaps) + 2):
            if length > 1:
                follow = np.append(self.hash[1][length - 1 :], np.zeros(length - 1, np.uint64))[: len(hashes)]
                self.hash.append(mix(self.hash[-1] * _STEP + follow))
            may = self.may[-1] & np.append(self.may[-1][1:], False)[: len(hashes)] if length > 1 else self.may[-1].copy()
            may[len(hashes) - length + 1 :] = False
            inside = max(0, len(hashes) - length + 1)
            may[:inside] &= piece[:inside] == piece[length - 1 :][:inside]
            if length <= len(bitmaps):
                bits = bitmaps[length - 1]
                at = self.hash[length] % np.uint64(8 * len(bits))
                may &= (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
            self.may.append(may)


def _seeds(langs: pa.Array) -> np.ndarray:
    """A number for each text's language, so that runs of different languages hash apart."""
    names = [name.encode() for name in langs.to_pylist()]
    hashes, first = word_hashes(np.frombuffer(b"".join(names), np.uint8), np.cumsum([0] + [len(n) for n in names]))
    return np.array([mix(hashes[a:b] * np.arange(1, b - a + 1, dtype=np.uint64)).sum(dtype=np.uint64) for a, b in zip(first[:-1], first[1:])], np.uint64)


def _counted(bitmaps):
    """Counts of the runs one word longer than the known bitmaps, by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = _seeds(batch["lang"])
            for row, end, data, starts in slices(batch["text"]):
                runs = _Runs(data, starts, seeds[row:end], bitmaps.value)
                found, count = np.unique(runs.hash[-1][runs.may[-1]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count.astype(np.int64))], ["run", "n"])

    return run


def _edges(bitmaps):
    """The longest run at each word with its weight, words in lower case and joined by a space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, langs = _seeds(batch["lang"]), batch["lang"]
            for row, end, data, starts in slices(batch["text"]):
                runs = _Runs(data, starts, seeds[row:end], bitmaps.value)
                length = np.sum(runs.may[1:], axis=0)
                chosen = mix(np.choose(length, runs.hash) + seeds[row:end][runs.text])
                _, first, weight = np.unique(chosen, return_index=True, return_counts=True)
                raw, n = data.tobytes(), length[first]
                last = np.where(n > 0, runs.end[np.minimum(first + n - 1, len(runs.end) - 1)], runs.begin[first]) if len(first) else first
                words = [b" ".join(raw[a:b].lower().split()).decode() for a, b in zip(runs.begin[first].tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(row + runs.text[first])), pa.array(n.astype(np.int32)), pa.array(words, pa.string()), pa.array(weight.astype(np.int64))],
                    ["lang", "length", "words", "weight"],
                )

    return run


def _bitmap(counts: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the runs that occur ``least`` times, at most ``MOST_BITS`` long however many they are."""
    frequent = written(counts.groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("run"), "frequent-runs")
    size = ROW_BITS
    while size < min(MOST_BITS, BITS_EACH * frequent.count()):
        size *= 2
    # The size is a power of two, so the remainder is the same for signed and unsigned hashes.
    place = F.col("run").bitwiseAND(F.lit(size - 1)) + 1
    rows = frequent.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(size // 8, np.uint8)
    for row, part in rows.collect():
        bits[(row - 1) * ROW_BITS // 8 : row * ROW_BITS // 8] = np.frombuffer(bytes(part), np.uint8)
    return bits


def phrase_graph(docs: DataFrame, least: int = 100, longest: int = LONGEST) -> DataFrame:
    """How often runs of words occur in each language: ``lang, length, words, n``.

    Holds every run of at most ``longest`` words that occurs ``least`` times or more, and
    for length 0 the number of all words. ``docs`` has ``text`` and ``lang``; a null text
    is empty and a null language is ``und``. A-Z count as a-z.
    """
    spark = docs.sparkSession
    ready(spark)
    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"), text_of(docs).alias("text"))
    bitmaps: list[np.ndarray] = []
    for _ in range(1, longest):
        known = spark.sparkContext.broadcast(list(bitmaps))
        bitmaps.append(_bitmap(texts.mapInArrow(_counted(known), "run bigint, n bigint"), least))
    known = spark.sparkContext.broadcast(bitmaps)
    edges = texts.mapInArrow(_edges(known), "lang string, length int, words string, weight bigint")
    edges = edges.groupBy("lang", "length", "words").agg(F.sum("weight").alias("weight"))
    flow = edges.select("lang", "words", "weight", F.explode(F.sequence(F.lit(0), "length")).alias("length"))
    counts = flow.groupBy("lang", "length", F.expr("substring_index(words, ' ', length)").alias("words")).agg(F.sum("weight").alias("n"))
    return written(counts.where((F.col("length") == 0) | (F.col("n") >= least)), "phrase-graph")


def branching(graph: DataFrame) -> DataFrame:
    """Phrases of ``graph`` that no longer one absorbs: neither all that follows nor all that precedes them is one word."""
    longer = graph.where("length > 2")
    parts = F.expr("array(substring_index(words, ' ', length - 1), substring_index(words, ' ', 1 - length))")
    around = longer.select("lang", "n", F.explode(parts).alias("words")).distinct()
    return graph.where("length > 1").join(around, ["lang", "words", "n"], "left_anti")


def collocations(docs: DataFrame, least: int = 100, top: int = 2_000, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their parts attract each other.

    A phrase of two to ``longest`` words that occurs ``a >= least`` times is cut in two at
    every place. With ``l`` and ``r`` the counts of the parts and ``n`` that of all words,
    a cut scores ``floor(1000 * a * n / (l * r))``; the lowest score counts, on a tie that
    of the first cut. Phrases that only occur within one longer phrase are left out. Ties
    in rank go to the more frequent phrase, then to the first in UTF-8 byte order.
    Repeated documents count each time; no documents give no phrases.
    """
    graph = phrase_graph(docs, least, longest)
    phrases = branching(graph).select("lang", "length", F.col("words").alias("phrase"), F.col("n").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.selectExpr("*", "substring_index(phrase, ' ', cut) AS left", "substring_index(phrase, ' ', cut - length) AS right")
    parts = graph.where("length > 0")
    left = parts.select("lang", F.col("words").alias("left"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("words").alias("right"), F.col("n").alias("r"))
    words = graph.where("length = 0").select("lang", "n")
    whole = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(words, "lang")
    score = F.expr("CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(15,0)) * CAST(n AS DECIMAL(19,0)) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    lowest = whole.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))
    order = Window.partitionBy("lang").orderBy(F.col("low.score").desc(), F.col("a").desc(), "phrase")
    # Spark keeps only the first phrases of each task before it brings a language together.
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "low.l", "low.r", "n", "low.score")
