"""The language of each document from its text, its declared language, its address and its host.

Letter triples of the texts give each language a likelihood. Two further
pieces of evidence are independent of it: the language that the markup
declares, and how often the document's host publishes in each language. Host
shares are smoothed towards those of their address suffix, and these towards
those of all documents. Bayes' rule puts them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandlivre.llm.arrow_text import slices
from grandlivre.llm.tables import ready, written

_CELLS = 1 << 15
#: Each byte as a letter class: A-Z lower-cased, bytes of other scripts as they are, all else a gap.
_LETTER = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint32)


def triples(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the letter triples of several texts, and where each text's begin."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    b = _LETTER[data]
    code = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    inside = np.ones(len(code), bool)
    for back in (1, 2):
        at = starts[1:-1] - back
        inside[at[(at >= 0) & (at < len(code))]] = False
    inside &= (b[1:-1] != 32) & ((b[:-2] != 32) | (b[2:] != 32))
    at = np.flatnonzero(inside)
    return ((code[at] * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64), np.searchsorted(at, starts)


def primary(declared: Column) -> Column:
    """``en`` of ``en-GB``; null unless it starts with a language code."""
    return F.nullif(F.lower(F.regexp_extract(declared.cast("string"), r"^\s*([A-Za-z]{2,3})(?:[-_].*)?\s*$", 1)), F.lit(""))


def suffix(host: Column) -> Column:
    """What follows the last dot of a host name; empty without one."""
    return F.lower(F.regexp_extract(host, r"\.([^.]+)$", 1))


def letter_profiles(texts: DataFrame, languages: list[str]) -> np.ndarray:
    """Log probability of each letter triple in the texts declared to be of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {lang: k for k, lang in enumerate(languages)}
        total = np.zeros(len(languages) * _CELLS, np.int64)
        for batch in batches:
            langs = np.array([number.get(x, -1) for x in batch.column(1).to_pylist()])
            for row, end, data, starts in slices(batch.column(0)):
                cells, begin = triples(data, starts)
                of = np.repeat(langs[row:end], np.diff(begin))
                total += np.bincount((of * _CELLS + cells)[of >= 0], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["cell", "n"])

    counts = np.full(len(languages) * _CELLS, 0.5)
    for row in texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["cell"]] += row["n"]
    counts = counts.reshape(-1, _CELLS)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def identify(
    docs: DataFrame,
    declared: str = "lang",
    host: str = "source",
    text: str = "text",
    key: str = "doc_id",
    least_chars: int = 1_000,
    trust: float = 0.9,
    pull: float = 20.0,
    evidence_chars: float = 200.0,
    accept: float = 0.5,
) -> DataFrame:
    """Language of each row, with its posterior probability and whether it is accepted.

    The candidates are the languages declared for texts of ``least_chars``
    characters in all, enough for a letter profile however large the table is;
    if there are none, all declared ones. ``trust`` is the chance that a declaration is
    right, ``pull`` the number of documents that a prior counts for, and the
    letters of a text count for ``evidence_chars`` of them at most, as they
    aren't independent. A text without letters (or null) is undetermined,
    ``und``, and not accepted; so is a row whose best language stays below
    ``accept``. Null declarations and hosts are no evidence. Returns one row
    per input row: the key, language, probability, text_language, kept. Ties
    go to the first language in the alphabet; an empty table gives no rows.
    """
    ready(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), primary(F.col(declared)).alias("declared"), F.coalesce(F.lower(F.col(host).cast("string")), F.lit("")).alias("host"))
    told_rows = rows.where("declared IS NOT NULL").groupBy("host", "declared")
    counts = written(told_rows.agg(F.count(F.lit(1)).alias("count"), F.sum(F.length("text")).alias("chars")), "hosts")
    # Codes have two or three letters, so fewer than 20,000 rows come to the driver.
    found = counts.groupBy("declared").agg(F.sum("count").alias("n"), F.sum("chars").alias("chars")).collect()
    declarations = {r["declared"]: r["n"] for r in found} or {"und": 1}
    languages = sorted(r["declared"] for r in found if (r["chars"] or 0) >= least_chars) or sorted(declarations)
    share = np.array([declarations[lang] for lang in languages], float)
    share /= share.sum()
    profiles = letter_profiles(rows.select("text", "declared"), languages)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, starts in slices(batch.column(1)):
                cells, begin = triples(data, starts)
                n = np.diff(begin)
                full = np.flatnonzero(n)
                out = np.zeros((end - row, len(languages)))
                if len(full):
                    for k in range(len(languages)):
                        out[full, k] = np.add.reduceat(profiles[k][cells].astype(np.float64), begin[:-1][full])
                    out[full] *= np.minimum(1, evidence_chars / n[full])[:, None]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], batch.column(2)[row:end], batch.column(3)[row:end], pa.array(n), pa.array(out.tolist(), pa.list_(pa.float64()))],
                    names=["key", "declared", "host", "letters", "fit"],
                )

    kind = docs.schema[key].dataType.simpleString()
    scored = rows.select("key", "text", "declared", "host").mapInArrow(score, f"key {kind}, declared string, host string, letters long, fit array<double>")

    each = range(len(languages))
    seen = [F.sum(F.when(F.col("declared") == lang, F.col("count")).otherwise(0)).alias(f"n{k}") for k, lang in enumerate(languages)]
    seen.append(F.sum(F.when(F.col("declared").isin(languages), F.col("count")).otherwise(0)).alias("n_all"))
    by_host = counts.groupBy("host").agg(*seen).withColumn("suffix", suffix(F.col("host")))
    by_suffix = by_host.groupBy("suffix").agg(*(F.sum(f"n{k}").alias(f"s{k}") for k in [*each, "_all"]))
    smooth = lambda name, k, prior: (F.col(f"{name}{k}") + pull * prior) / (F.col(f"{name}_all") + pull)
    priors = by_host.join(by_suffix, "suffix").select(F.col("host").alias("h"), F.array(*(F.log(smooth("n", k, smooth("s", k, F.lit(float(share[k]))))) for k in each)).alias("prior"))

    told = [F.when(F.col("declared") == lang, np.log(trust).item()).when(F.col("candidate"), float(np.log((1 - trust) / max(1, len(languages) - 1)))).otherwise(0.0) for lang in languages]
    usual = [F.coalesce(F.col("prior")[k], F.lit(float(np.log(share[k])))) for k in each]
    joined = scored.withColumn("candidate", F.col("declared").isin(languages)).join(written(priors, "priors"), F.col("host") == F.col("h"), "left")
    weighed = joined.select("key", "letters", "fit", F.array(*(F.col("fit")[k] + told[k] + usual[k] for k in each)).alias("log"))
    best = weighed.withColumn("top", F.array_max("log"))
    named = F.array(*(F.lit(lang) for lang in languages))
    chance = 1 / F.aggregate("log", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top")))
    has = F.col("letters") > 0
    pick = lambda values, top: F.element_at(named, F.array_position(values, top).cast("int"))
    result = best.select(
        F.col("key").alias(key),
        F.when(has & (chance >= accept), pick(F.col("log"), F.col("top"))).otherwise("und").alias("language"),
        F.when(has, chance).otherwise(0.0).alias("probability"),
        F.when(has, pick(F.col("fit"), F.array_max("fit"))).otherwise("und").alias("text_language"),
    )
    return result.withColumn("kept", F.col("language") != "und")
