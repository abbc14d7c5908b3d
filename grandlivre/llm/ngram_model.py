"""Score documents with a word n-gram model by deleted interpolation.

The model mixes maximum-likelihood estimates of orders 2 to ``order``, the
word's own frequency and a uniform share for unknown words. The mixture
weights depend on how often the context was seen; expectation-maximisation
learns them on held-out counts, that is on documents whose own words are
deleted from the counts for this purpose.

Every n-gram keeps its exact count, however rare. Texts are dealt out in blocks of
a few megabytes. A block sends its distinct n-grams, sorted by hash, to the parts
of the hash range and gets their counts in all texts back in the same order. A
part receives each n-gram at most once per block, so there are no hot keys. Each
order is counted on its own, so only one order's n-grams are on the move at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grandlivre.llm.arrow_text import mix, utf8, word_hashes
from grandlivre.llm.tables import ready, written

END = np.uint64(0x5851F42D4C957F2D)
#: Contexts are put into buckets by how often they occur: once, twice, 3-4, 5-8 times and so on, whatever the size of the corpus.
_BUCKETS = 48
_STEPS = 5  # of a probability's logarithm in the held-out counts, per factor of ten
_NEVER = 63
#: Bytes of text in a block, and n-grams in a part of the hash range, about.
_BLOCK = 4 << 20
_PART = 4 << 20
_LEAST_PARTS = 256
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tokens(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts, an end behind each text, and where each text begins."""
    words, first = word_hashes(data, starts)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def histories(t: np.ndarray, begin: np.ndarray, n: int) -> np.ndarray:
    """For each token a hash of the n - 1 tokens before it; ends stand before a text."""
    place = np.arange(len(t)) - np.repeat(begin[:-1], np.diff(begin))
    out = np.full(len(t), np.uint64(n))
    for back in range(1, n):
        earlier = np.concatenate([np.full(min(back, len(t)), END), t[:-back]])
        out = mix(out * np.uint64(3) + np.where(place >= back, earlier, END))
    return out


def followed(history: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Hash of each history together with its token."""
    return mix(history * np.uint64(5) + t)


def text_tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return tokens(*utf8(pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks])))


def grams(t: np.ndarray, begin: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n-gram that ends at each token."""
    return t if n == 1 else followed(histories(t, begin, n), t)


def planes(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes in front, then all second bytes and so on, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unplaned(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def frequency(seen: np.ndarray) -> np.ndarray:
    """The bucket of a context that occurs ``seen`` times."""
    return np.minimum(np.ceil(np.log2(np.maximum(seen, 1))).astype(np.int64), _BUCKETS - 1)


def estimates(counts: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token its context's bucket, and a maximum-likelihood estimate for each order from 2 up.

    ``counts`` has those of the n-grams that end at each token, by order.
    """
    bucket = np.zeros(counts.shape[1], np.int64)
    chance = np.zeros((len(counts) - 1, counts.shape[1]))
    for k in range(len(counts) - 1):
        # A context occurs as often as the n-gram it is; before a text stand ends, one for each text.
        seen = np.roll(counts[k], 1)
        seen[begin[:-1]] = counts[0][begin[1:] - 1]
        chance[k] = counts[k + 1] / np.maximum(seen, 1)
        bucket = np.where(seen > 0, 1 + k * _BUCKETS + frequency(seen), bucket)
    return bucket, chance


def steps(chance: np.ndarray) -> np.ndarray:
    """A probability's logarithm in whole steps."""
    with np.errstate(divide="ignore"):
        return np.where(chance > 0, np.minimum(np.round(-np.log10(chance) * _STEPS), _NEVER - 1), _NEVER).astype(np.int64)


def learn_weights(cells: np.ndarray, n: np.ndarray, orders: int, unseen: float, rounds: int = 40) -> np.ndarray:
    """Mixture weights for each bucket: for the orders from 2 up, the word alone and the uniform share.

    Each cell packs a bucket and the steps of ``orders`` + 1 probabilities; ``n`` says how many held-out tokens it has.
    """
    size = 1 + orders * _BUCKETS
    chance = np.full((len(cells), orders + 2), unseen)
    for k in range(orders + 1):
        step = (cells >> (6 * k)) & 63
        chance[:, k] = np.where(step == _NEVER, 0, 10.0 ** (-step / _STEPS))
    bucket = cells >> (6 * (orders + 1))
    weights = np.full((size, orders + 2), 1 / (orders + 2))
    for _ in range(rounds):
        share = weights[bucket] * chance
        share *= (n / share.sum(axis=1))[:, None]
        # One more token, dealt as those of all buckets are, keeps every weight above zero and serves buckets without any.
        usual = share.sum(axis=0) + 1 / (orders + 2)
        total = np.stack([np.bincount(bucket, share[:, k], size) for k in range(orders + 2)], axis=1) + usual / usual.sum()
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def count_grams(texts: DataFrame, order: int, parts: int, held_out: int, tune: int) -> DataFrame:
    """For each block and part of the hash range, the counts of the block's n-grams of an order, sorted by their hashes.

    ``n`` counts all training texts, ``tuned`` those of the tuning fold (for its own blocks only). One row of each
    part also says how many n-grams it knows, and how often they occur in all and in the tuning fold.
    """

    def send(rows: pa.Table) -> pa.Table:
        keys, n = np.unique(grams(*text_tokens(rows.column("text")), order), return_counts=True)
        part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        there, first = np.unique(part, return_index=True)
        edges = [*first.tolist(), len(keys)]
        cut = list(zip(edges, edges[1:]))
        deltas = [planes(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in cut]
        same = [pa.array(np.full(len(cut), rows.column(c)[0].as_py())) for c in ("block", "fold")]
        return pa.table([*same, pa.array(there), pa.array(deltas, pa.binary()), pa.array([planes(n[a:b]) for a, b in cut], pa.binary())], ["block", "fold", "part", "keys", "n"])

    def count(rows: pa.Table) -> pa.Table:
        folds = rows.column("fold").to_numpy()
        keys = [np.cumsum(unplaned(x), dtype=np.uint64) for x in rows.column("keys").to_pylist()]
        edges = np.cumsum([0, *map(len, keys)])
        n = np.concatenate([unplaned(x) for x in rows.column("n").to_pylist()]).astype(np.int64)
        fold = np.repeat(folds, np.diff(edges))
        distinct, of = np.unique(np.concatenate(keys), return_inverse=True)
        total, tuned = (np.bincount(of, np.where(x, n, 0), len(distinct)).astype(np.int64) for x in (fold != held_out, fold == tune))
        sums = [np.count_nonzero(total), total.sum(), tuned.sum()]
        mine = [of[a:b] for a, b in zip(edges, edges[1:])]
        return pa.table(
            [
                rows.column("block"),
                rows.column("part"),
                pa.array([planes(total[x]) for x in mine], pa.binary()),
                pa.array([planes(tuned[x]) if f == tune else None for x, f in zip(mine, folds)], pa.binary()),
                *(pa.array([int(x)] + [0] * (len(mine) - 1), pa.int64()) for x in sums),
            ],
            ["block", "part", "n", "tuned", "known", "total", "tuned_total"],
        )

    sent = texts.groupBy("block").applyInArrow(send, "block long, fold long, part long, keys binary, n binary")
    return sent.groupBy("part").applyInArrow(count, "block long, part long, n binary, tuned binary, known long, total long, tuned_total long")


def counted(rows: pa.Table, counts: pa.Table, order: int, deleted: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the n-grams that end at each token of a block, by order, and where each text begins; without the tuning fold's if ``deleted``."""
    t, begin = text_tokens(rows.column("text"))
    counts = counts.sort_by([("order", "ascending"), ("part", "ascending")])
    orders = counts.column("order").to_numpy()
    out = np.zeros((order, len(t)), np.int64)
    for k in range(order):
        mine = counts.slice(np.searchsorted(orders, k + 1), np.count_nonzero(orders == k + 1))
        n = np.concatenate([unplaned(x) for x in mine.column("n").to_pylist()]).astype(np.int64)
        if deleted:
            n -= np.concatenate([unplaned(x) for x in mine.column("tuned").to_pylist()]).astype(np.int64)
        out[k] = n[np.unique(grams(t, begin, k + 1), return_inverse=True)[1]]
    return out, begin


@contextmanager
def shuffles_cleaned(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query that runs inside as soon as it ends."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def fold_of(key: Column, folds: int) -> Column:
    """The remainder of the key's CRC-32, taken as text."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds)).cast("int")


def score_documents(docs: DataFrame, order: int = 3, folds: int = 7, held_out: int = 2, tune: int = 3) -> DataFrame:
    """Log10 probability of each text, under the n-gram model and under single words.

    Tokens are the words between ASCII white space, A-Z lower-cased, and an end
    behind each text. The documents whose doc_id (its text's CRC-32) leaves the
    remainder ``held_out`` are scored only; the model learns from all others.
    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, held_out, n_tokens, n_known (tokens that occur in
    training), train_tokens, base_score (word frequencies, one added to each)
    and score. A null or empty text is its end alone, a null doc_id counts as an
    empty one for the folds, and an empty table gives no rows.
    """
    ready(docs.sparkSession)
    texts = docs.select(fold_of(F.col("doc_id"), folds).cast("long").alias("fold"), F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A row's block depends on its content alone, so it is the same each time the rows are read.
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // (folds * _BLOCK))) * folds + F.col("fold")
    texts = texts.withColumn("block", block)
    # A word and the space behind it have about six bytes.
    parts = max(_LEAST_PARTS, size // (6 * _PART))
    with shuffles_cleaned(docs.sparkSession):
        tables = [written(count_grams(texts, n, parts, held_out, tune), "counts") for n in range(1, order + 1)]
    known, total, tuned_total = (int(x or 0) for x in tables[0].agg(F.sum("known"), F.sum("total"), F.sum("tuned_total")).first())
    counts = reduce(DataFrame.unionByName, [x.select("block", F.lit(n).alias("order"), "part", "n", "tuned") for n, x in enumerate(tables, 1)])
    orders = order - 1
    unseen = 1 / (known + 1)

    def held_out_cells(rows: pa.Table, found: pa.Table) -> pa.Table:
        """Tokens of the tuning fold by cell."""
        n, begin = counted(rows, found, order, deleted=True)
        bucket, chance = estimates(n, begin)
        cell = bucket << (6 * (orders + 1))
        for k, p in enumerate([*chance, n[0] / max(total - tuned_total, 1)]):
            cell |= steps(p) << (6 * k)
        distinct, seen = np.unique(cell, return_counts=True)
        return pa.table([pa.array(distinct), pa.array(seen)], ["cell", "seen"])

    tuning = texts.where(F.col("fold") == tune).groupBy("block").cogroup(counts.where("tuned IS NOT NULL").groupBy("block"))
    # As many rows as there are combinations of rounded probabilities.
    held = tuning.applyInArrow(held_out_cells, "cell long, seen long").groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    weights = learn_weights(held.column("cell").to_numpy().astype(np.int64), held.column("seen").to_numpy().astype(float), orders, unseen)

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        n, begin = counted(rows, found, order)
        bucket, chance = estimates(n, begin)
        w = weights[bucket]
        p = (w[:, :orders] * chance.T).sum(axis=1) + w[:, orders] * n[0] / max(total, 1) + w[:, orders + 1] * unseen
        sums = [np.add.reduceat(x, begin[:-1]) for x in ((n[0] > 0).astype(np.int64), np.log10((n[0] + 1) / (total + known + 1)), np.log10(p))]
        return pa.table([rows.column("doc_id"), rows.column("fold"), pa.array(np.diff(begin)), *map(pa.array, sums)], ["doc_id", "fold", "n_tokens", "n_known", "base_score", "score"])

    scored = texts.groupBy("block").cogroup(counts.drop("tuned").groupBy("block")).applyInArrow(score, "doc_id long, fold long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", (F.col("fold") == held_out).alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
