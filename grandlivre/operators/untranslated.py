"""Frequent phrases that the translation rules leave as they are."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND_SCHEMA = "target_column string, phrase string, words int, lines bigint"


def word_runs(text: str) -> Column:
    """The distinct longest runs of words with one space between neighbours; a word is a run of letters."""
    pieces = F.split(text, r" {2,}|[^\p{L} ]")
    return F.array_sort(F.array_distinct(F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p != "")))


def phrases_of(run: str, longest: int, known: set[str] | None) -> Iterator[tuple[str, int]]:
    """Phrases of ``run`` with over half of ``longest`` words, up to ``longest``.

    ``known`` holds the frequent phrases of exactly half that length; a phrase is given only
    if all its parts of that length are among them. Without ``known``, single words are given.
    """
    words = run.split(" ")
    if known is None:
        yield from ((w, 1) for w in words)
        return
    half = longest // 2
    frequent = [" ".join(words[i : i + half]) in known for i in range(len(words) - half + 1)]
    for start, begins in enumerate(frequent):
        if not begins:
            continue
        for size in range(half + 1, longest + 1):
            last = start + size - half
            if last >= len(frequent) or not frequent[last]:
                break
            yield " ".join(words[start : start + size]), size


def _count_phrases(texts: DataFrame, longest: int, known: dict[str, set[str]] | None) -> DataFrame:
    """Lines that keep each phrase of one range of lengths; each task adds up a batch before the shuffle."""
    import pyarrow as pa

    def count(batches):
        for batch in batches:
            lines: Counter = Counter()
            for row in batch.to_pylist():
                column = row["target_column"]
                mine = None if known is None else known.get(column, set())
                source = {p for run in row["source_runs"] for p in phrases_of(run, longest, mine)}
                kept = source if row["kept_runs"] is None else source & {p for run in row["kept_runs"] for p in phrases_of(run, longest, mine)}
                for phrase, words in kept:
                    lines[column, phrase, words] += row["lines"]
            columns, phrases, words = zip(*lines) if lines else ((), (), ())
            arrays = [pa.array(columns, pa.string()), pa.array(phrases, pa.string()), pa.array(words, pa.int32()), pa.array(lines.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["target_column", "phrase", "words", "lines"])

    return texts.mapInArrow(count, FOUND_SCHEMA).groupBy("target_column", "phrase", "words").agg(F.sum("lines").alias("lines"))


def untranslated_phrases(texts: DataFrame, store: Callable[[DataFrame, str], DataFrame], one_in: int = 1000) -> DataFrame:
    """``target_column, phrase, lines``: phrases that stay in the translation of at least one line in ``one_in``.

    ``texts`` holds distinct texts as ``target_column, source_text, translated, lines``. A phrase
    is one or more words with single spaces between them. It counts for a line when it stands, in
    whole words, both in the text and in its translation. A phrase inside a longer frequent one
    with as many lines is left out.

    Phrases grow by doubling: only where all parts of a length are frequent are phrases of up to
    twice that length counted, so the number of passes grows with the logarithm of the longest
    frequent phrase. Each pass hands the frequent phrases of one length to the tasks. They are at
    most ``one_in`` times the mean number of words in a text, however large the ledger is.
    ``store`` writes a table and reads it back.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    total = {r["target_column"]: r["lines"] for r in texts.groupBy("target_column").agg(F.sum("lines").alias("lines")).collect()}
    if not total:
        return texts.sparkSession.createDataFrame([], FOUND_SCHEMA).drop("words")
    # Texts that differ in numbers and signs alone become one row; no kept runs means the same ones.
    runs = texts.select("target_column", word_runs("source_text").alias("source_runs"), word_runs("translated").alias("kept_runs"), "lines")
    runs = runs.withColumn("kept_runs", F.when(F.col("kept_runs") != F.col("source_runs"), F.col("kept_runs")))
    runs = store(runs.where(F.size("source_runs") > 0).groupBy("target_column", "source_runs", "kept_runs").agg(F.sum("lines").alias("lines")), "word_runs")
    enough = F.lit(False)
    for column, lines in total.items():
        enough = enough | ((F.col("target_column") == column) & (F.col("lines") * one_in >= lines))

    longest, known, found = 1, None, None
    while known is None or known:
        counted = store(_count_phrases(runs, longest, known).where(enough), f"phrases_{longest}")
        found = counted if found is None else found.unionByName(counted)
        known = {}
        for r in counted.where(F.col("words") == longest).select("target_column", "phrase").toLocalIterator():
            known.setdefault(r["target_column"], set()).add(r["phrase"])
        longest *= 2

    # A phrase inside a longer one with as many lines is also inside one that is a single word longer.
    shorter = F.array(F.regexp_replace("phrase", r"^[^ ]+ ", ""), F.regexp_replace("phrase", r" [^ ]+$", ""))
    covered = found.where(F.col("words") > 1).select("target_column", F.explode(shorter).alias("phrase"), "lines").distinct()
    return found.join(covered, ["target_column", "phrase", "lines"], "left_anti").select("target_column", "phrase", "lines")
