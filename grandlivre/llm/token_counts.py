"""Token totals and quantiles for every context limit, from an exact length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grandlivre.llm.encoding import default_tokenizer, encoder
from grandlivre.llm.tables import ready, written

BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """How many documents have each encoded length: n_tokens, n_docs."""
    path = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            lengths = [len(ids) for at in range(0, batch.num_rows, 256) for ids in encode([t or "" for t in batch.column(0).slice(at, 256).to_pylist()])]
            values, counts = np.unique(np.array(lengths, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts.astype(np.int64))], names=["n_tokens", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "n_tokens long, n long")
    return found.groupBy("n_tokens").agg(F.sum("n").alias("n_docs"))


def token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per encoded length that occurs, taken as a context limit.

    Returns n_tokens, n_docs (documents of this length), docs_within and
    docs_beyond the limit, tokens_within (of the documents that fit),
    truncated_tokens (of all documents, cut at the limit), total_tokens, and
    quantile (share of documents that fit). A null or empty text has no
    tokens; repeated rows count as often as they occur; an empty table gives
    no rows. Only ``text`` is read.

    Sums run within blocks of lengths and over the blocks' totals; only those
    totals, one row for each ``BLOCK`` lengths, meet in one task.
    """
    ready(docs.sparkSession)
    counts = written(length_histogram(docs, tokenizer), "lengths").withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    docs_, tokens = F.sum("n_docs"), F.sum(F.col("n_docs") * F.col("n_tokens"))
    every, earlier = Window.partitionBy(), Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy("block").agg(docs_.alias("d"), tokens.alias("t")).select(
        "block",
        F.coalesce(F.sum("d").over(earlier), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("tokens_before"),
        F.sum("d").over(every).alias("all_docs"),
        F.sum("t").over(every).alias("total_tokens"),
    )
    upto = Window.partitionBy("block").orderBy("n_tokens")
    within = counts.join(offsets, "block").select(
        "n_tokens",
        "n_docs",
        (F.col("docs_before") + docs_.over(upto)).alias("docs_within"),
        (F.col("tokens_before") + tokens.over(upto)).alias("tokens_within"),
        "all_docs",
        "total_tokens",
    )
    beyond = F.col("all_docs") - F.col("docs_within")
    return within.select(
        "n_tokens",
        "n_docs",
        "docs_within",
        beyond.alias("docs_beyond"),
        "tokens_within",
        (F.col("tokens_within") + beyond * F.col("n_tokens")).alias("truncated_tokens"),
        "total_tokens",
        (F.col("docs_within") / F.col("all_docs")).alias("quantile"),
    )
