"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact check.

A document is the set of its five-word shingles. Equal sets form one class.
Signatures of the classes are cut into bands; classes that agree on a band
share a bucket. Candidate pairs are compared one batch of hashes at a time,
and a pair goes as soon as its posterior chance of reaching the threshold
falls below a chosen miss probability. The full sets decide on the rest.

A bucket is first compared with one random member, which joins groups of copies
with few pairs. What can still be linked across components is found without
looking at all pairs: each bucket takes the member with most links as its hub,
and every member is described by its marks, the shingles in which it differs from
the hub. Two members differ in exactly the marks that only one of them has. If one
of them isn't linked with the hub, a link between them needs a known number of
common marks, so only members that share one of their rarest marks are compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grandlivre.llm.arrow_text import shingle_hashes, slices, word_hashes
from grandlivre.llm.components import components
from grandlivre.llm.tables import ready, written

WIDTH = 5
BANDS = 32
ROWS = 4
BATCH = 32
_HASHES = BANDS * ROWS
_rng = np.random.default_rng(7)
_FACTOR = (_rng.integers(0, 2**31, _HASHES) * 2 + 1).astype(np.uint32)
_SHIFT = _rng.integers(0, 2**32, _HASHES).astype(np.uint32)


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, int, list[np.ndarray]]]:
    """For consecutive rows of each batch (id, text), the distinct shingles of every text."""
    for batch in batches:
        for row, end, data, starts in slices(batch.column(1)):
            runs, begin = shingle_hashes(*word_hashes(data, starts), WIDTH)
            yield batch, row, end, [np.unique(runs[a:b]) for a, b in zip(begin, begin[1:])]


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, row, end, sets in shingle_sets(batches):
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        full = np.flatnonzero(sizes)
        signature = np.zeros((len(sets), _HASHES), np.uint32)
        if len(full):
            values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
            begin = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            for k in range(_HASHES):
                signature[full, k] = np.minimum.reduceat(values * _FACTOR[k] + _SHIFT[k], begin)
        keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0)[row:end], pa.array(sizes), pa.array(keys, pa.binary()), pa.array([s.tobytes() for s in signature], pa.binary())],
            names=["doc_id", "n_shingles", "set_key", "signature"],
        )


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, row, end, sets in shingle_sets(batches):
        edges = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.ListArray.from_arrays(pa.array(edges), pa.array(values))], names=["id", "shingles"])


def tail(hits: int, tried: int, threshold: float) -> float:
    """Chance that the similarity is at least ``threshold`` after ``hits`` of ``tried`` equal hashes, all values being as likely before."""
    n = tried + 1
    return sum(math.comb(n, i) * threshold**i * (1 - threshold) ** (n - i) for i in range(hits + 1))


def fewest_hits(threshold: float, miss: float) -> list[int]:
    """For each batch, the fewest equal hashes so far that keep a pair."""
    return [next(m for m in range(n + 1) if tail(m, n, threshold) >= miss) for n in range(BATCH, _HASHES + 1, BATCH)]


def plausible(pairs: DataFrame, signatures: DataFrame, threshold: float, miss: float) -> DataFrame:
    """Pairs that survive the comparison of their signatures, batch after batch."""
    least = fewest_hits(threshold, miss)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, _HASHES) for c in (2, 3))
            alive, hits = np.arange(len(x)), np.zeros(len(x), np.int64)
            for k, enough in enumerate(least):
                part = slice(k * BATCH, (k + 1) * BATCH)
                hits[alive] += (x[alive, part] == y[alive, part]).sum(axis=1)
                alive = alive[hits[alive] >= enough]
            yield batch.select([0, 1]).take(pa.array(alive))

    side = lambda own, name: signatures.select(F.col("id").alias(own), F.col("signature").alias(name))
    both = pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y")
    return both.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, threshold: int = 75, miss: float = 1e-6) -> DataFrame:
    """For each document, the group of near duplicates it belongs to.

    Two documents are linked when their shingle sets share at least
    ``threshold`` percent of their union. Words are runs of characters other
    than ASCII white space, A-Z lower-cased; a text of fewer than five words is
    one shingle; an empty or null text has none and links with nothing. Needs
    ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable), kept (it is its own component_id). A row with a null doc_id
    links with nothing and is kept.
    """
    ready(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    sketches = written(texts.mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, signature binary"), "sketches")
    named = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = written(named.groupBy("set_key").agg(F.min_by(F.struct("signature", "n_shingles"), "doc_id").alias("s"), F.min("doc_id").alias("id")).select("set_key", "id", "s.*"), "classes")

    def sets_of(ids: DataFrame) -> DataFrame:
        """Full shingle sets of some documents."""
        wanted = texts.join(written(ids.distinct(), "ids"), texts["doc_id"] == F.col("id"), "left_semi")
        return written(wanted.mapInArrow(full_sets, "id long, shingles array<long>"), "sets")

    def links(pairs: DataFrame) -> DataFrame:
        """Of candidate pairs (a, b), those whose full sets are similar enough."""
        left = written(plausible(pairs, classes, threshold / 100, miss), "pairs")
        sets = sets_of(left.select(F.col("a").alias("id")).unionByName(left.select(F.col("b").alias("id"))))
        side = lambda own, name: sets.select(F.col("id").alias(own), F.col("shingles").alias(name))
        shared = F.size(F.array_intersect("x", "y"))
        return left.join(side("a", "x"), "a").join(side("b", "y"), "b").where(100 * shared >= threshold * (F.size("x") + F.size("y") - shared)).select("a", "b").distinct()

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring("signature", k * (4 * ROWS) + 1, F.lit(4 * ROWS))))
    members = classes.select("id", "n_shingles", F.explode(bands).alias("bucket"))
    near_size = lambda x, y: 100 * F.least(x, y) >= threshold * F.greatest(x, y)
    random = F.min_by(F.struct(F.col("id").alias("p"), F.col("n_shingles").alias("pn")), F.xxhash64("id", "bucket"))
    shared = members.groupBy("bucket").agg(random.alias("random"), F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket", "random.*")
    crowd = written(members.join(written(shared, "buckets"), "bucket"), "members")
    pair = [F.least("id", "p").alias("a"), F.greatest("id", "p").alias("b")]
    edges = links(crowd.where(F.col("id") != F.col("p")).where(near_size(F.col("n_shingles"), F.col("pn"))).select(*pair).distinct()).checkpoint()

    degree = edges.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    group = components(edges).withColumnRenamed("node", "id").join(degree, "id")
    placed = crowd.select("bucket", "id", "n_shingles").join(group, "id", "left")
    placed = written(placed.select("bucket", "id", "n_shingles", F.coalesce("component_id", "id").alias("c"), F.coalesce("degree", F.lit(0)).alias("degree")), "placed")
    hubs = placed.groupBy("bucket").agg(F.max(F.struct("degree", F.xxhash64("id").alias("h"), "id", "c")).alias("top")).select("bucket", F.col("top.id").alias("hub"), F.col("top.c").alias("hc"))
    stars = placed.join(hubs, "bucket").where("id != hub").select("hub", "id", "n_shingles", "c", (F.col("c") != F.col("hc")).alias("apart")).distinct()
    stars = written(stars, "stars")
    undecided = stars.groupBy("hub").agg(F.max("apart").alias("any")).where("any").select("hub")
    stars = written(stars.join(undecided, "hub"), "undecided")
    sets = sets_of(stars.select("id").union(stars.select("hub")))
    # What tells a member from its hub: shingles of its own, and those of the hub that it lacks.
    own = stars.join(sets.select("id", F.col("shingles").alias("x")), "id").join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("y")), "hub")
    marks = F.concat(F.array_except("x", "y"), F.transform(F.array_except("y", "x"), lambda s: F.xxhash64(s)))
    own = own.select("hub", "id", "n_shingles", "c", "apart", marks.alias("marks"), F.size("y").alias("hub_size"))
    slack = (100 + threshold) * F.size("marks") - (100 - threshold) * F.col("n_shingles")
    own = own.withColumn("slack", slack).withColumn("far", F.col("apart") & (F.col("slack") > (100 - threshold) * F.col("hub_size")))
    own = written(own.select("hub", "id", "n_shingles", "c", "apart", "far", "slack", F.explode_outer("marks").alias("mark")), "marks")
    # Marks that only one component has can't link it with another one, however many members share them.
    common = own.groupBy("hub", "mark").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("any"), (F.min("c") < F.max("c")).alias("mixed")).where("mixed AND any").select("hub", "mark", "n")
    # A pair whose first common mark, by rarity, has few marks left behind it can't have enough in common.
    left = F.row_number().over(Window.partitionBy("hub", "id").orderBy(F.desc("n"), "mark"))
    ranked = written(own.join(common, ["hub", "mark"]).withColumn("left", left), "ranked")
    far = ranked.where("far").select("hub", "mark", F.col("id").alias("p"), F.col("n_shingles").alias("pn"), F.col("c").alias("pc"), F.col("slack").alias("ps"), F.col("left").alias("pl"))
    enough = 2 * (100 + threshold) * F.least("left", "pl") >= F.col("slack") + F.col("ps")
    across = ranked.join(far, ["hub", "mark"]).where(F.col("c") != F.col("pc")).where(near_size(F.col("n_shingles"), F.col("pn"))).where(enough).select(*pair).distinct()
    with_hub = own.where("apart AND NOT far").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    across = across.unionByName(with_hub).distinct()
    group = components(edges.unionByName(links(across)).distinct().checkpoint()).select(F.col("node").alias("id"), "component_id")

    found = classes.select("set_key", "id").join(group, "id", "left").select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.drop("signature").join(found, "set_key", "left").select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"))
