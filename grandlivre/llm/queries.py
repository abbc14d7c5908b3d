"""The operators of this package applied to the tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandlivre.llm.decontaminate import leaks
from grandlivre.llm.exact_dedup import exact_duplicates
from grandlivre.llm.language import identify
from grandlivre.llm.lexicon import decode_ids, encode_texts
from grandlivre.llm.licences import licence_statements
from grandlivre.llm.line_templates import drop_recurring_lines
from grandlivre.llm.main_text import main_texts
from grandlivre.llm.near_dedup import near_duplicates
from grandlivre.llm.ngram_model import score_documents
from grandlivre.llm.packing import pack
from grandlivre.llm.phrases import collocations
from grandlivre.llm.tables import table
from grandlivre.llm.token_counts import token_counts


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 1024 tokens."""
    return pack(table(spark, folder, "documents"), length=1024, end_id=2)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays among those with the same text."""
    return exact_duplicates(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, its source taken as the host."""
    return identify(table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each web page, from its text without markup, its html element and its address."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    text = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1[^>]*>", " "), "<[^>]*>", " ")
    declared = F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([\w-]+)""", 1)
    host = F.regexp_extract(F.col("url").cast("string"), r"://(?:[^/@]*@)?([^/:?#]*)", 1)
    pages = table(spark, folder, "pages").select("page_id", text.alias("text"), declared.alias("lang"), host.alias("host"))
    return identify(pages, host="host", key="page_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in documents."""
    return licence_statements(table(spark, folder, "documents"))


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    return token_counts(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(table(spark, folder, "pages"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under an n-gram model."""
    return score_documents(table(spark, folder, "documents"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that recur across them."""
    return drop_recurring_lines(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = decode_ids(encode_texts(table(spark, folder, "documents"), tokenizer), tokenizer)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations(table(spark, folder, "documents"))
