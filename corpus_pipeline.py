"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder). It works on all documents
that the stage before it kept; every stage but the last returns the columns of
the documents table. ``run`` writes each stage's result to the shared folder
and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandlivre.llm.decontaminate import leaks
from grandlivre.llm.language import identify
from grandlivre.llm.line_templates import drop_recurring_lines
from grandlivre.llm.near_dedup import near_duplicates
from grandlivre.llm.packing import pack
from grandlivre.llm.tables import table, without, written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, such as those without any letters."""
    return without(docs, written(identify(docs).where("NOT kept").select("doc_id").distinct(), "unknown-language"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur across documents, and documents that consist of nothing else.

    Passages shared by a few documents stay, so that near copies are still alike in the next stage.
    """
    cleaned = drop_recurring_lines(docs, passage_docs=10)
    emptied = (F.col("dropped_lines") > 0) & (F.trim(F.regexp_replace("text", r"\s+", " ")) == "")
    return cleaned.where(~emptied).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without(docs, written(near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "near-duplicates"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, written(leaks(docs, table(spark, folder, "benchmark")).select("doc_id").distinct(), "leaks"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack(docs)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_boilerplate),
    ("near deduplication", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
