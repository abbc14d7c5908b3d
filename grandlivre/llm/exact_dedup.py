"""Exact duplicates by a tree of merged digest runs.

Each document becomes a digest of its text without white space. The documents
are dealt into runs; a run is sorted by digest and reduced to one record per
digest. Runs then merge in rounds, ``fan_in`` at a time, and every merge keeps
the best record of each digest. The answers go back down by digest and run, so
even a text that makes up most of the table is spread over all runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandlivre.llm.tables import ready, text_of, written

WHITE_SPACE = " \t\n\x0b\f\r"


def digests(docs: DataFrame, runs: int) -> DataFrame:
    """doc_id, digest and length of each text, and the run it is dealt to."""
    text = text_of(docs)
    bare = F.translate(text, WHITE_SPACE, "")
    return docs.select(
        F.col("doc_id"),
        F.unhex(F.sha2(bare, 256)).alias("digest"),
        F.length(text).alias("n_chars"),
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int").alias("run"),
    )


def exact_duplicates(docs: DataFrame, runs: int = 64, fan_in: int = 8) -> DataFrame:
    """For each row, which document stays among those with the same text.

    Texts are equal when they are identical without white space; null counts
    as empty. The one with the most characters stays, then the smallest
    doc_id; a null doc_id comes after all others. Rows that repeat a doc_id
    and its text share one fate. Needs ``doc_id`` and ``text``; other columns
    are ignored. Returns doc_id, keep_id, group_size, kept, text_sha256, one
    row per input row.
    """
    ready(docs.sparkSession)
    rows = written(digests(docs, runs), "digests")
    # The smallest of these is the document that stays.
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"))
    leaves = merged = rows.groupBy("digest", "run").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("n"))
    width = runs
    while width > 1:
        width = -(-width // fan_in)
        merged = merged.groupBy("digest", F.floor(F.col("run") / fan_in).cast("int").alias("run")).agg(F.min("best").alias("best"), F.sum("n").alias("n"))
    answers = leaves.select("digest", "run").join(merged.select("digest", "best", "n"), "digest")
    kept = F.col("doc_id").eqNullSafe(F.col("best.id"))
    return rows.join(answers, ["digest", "run"]).select(
        "doc_id", F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"), kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
