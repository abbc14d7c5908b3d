"""General translation rules for users who have no rule table yet.

``starter.csv`` lists English words and phrases of bookkeeping texts with their French
terms. They match whole words in any case, in singular or plural, and longer phrases
win over the words in them. Extend a copy of the table with a company's own terms; the
rule engine and its checks are the same.
"""

from __future__ import annotations

import csv
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from grandlivre.operators.glossary import RULE_SCHEMA
from grandlivre.schema import LABELS


def starter_terms() -> list[tuple[str, str]]:
    """English and French terms, the longest first."""
    text = (resources.files(__package__) / "starter.csv").read_text(encoding="utf-8")
    terms = [(row["english"], row["french"]) for row in csv.DictReader(text.splitlines())]
    return sorted(terms, key=lambda t: (-len(t[0]), t[0]))


def word_pattern(english: str) -> str:
    """Matches the term in whole words, with any spaces between them and an optional plural."""
    words = r"\s+".join(english.split())
    plural = words[:-1] + "(?:y|ies)" if words[-1] == "y" and words[-2] not in "aeiou" else words + ("(?:es)?" if words[-1] in "sxh" else "s?")
    return rf"(?i)(?<![\p{{L}}\p{{N}}]){plural}(?![\p{{L}}\p{{N}}])"


def starter_rules(spark: SparkSession) -> DataFrame:
    """The terms as a rule table for stage ``translate`` of all three labels."""
    rows = [("translate", label, n, word_pattern(english), french, True, None) for label in LABELS for n, (english, french) in enumerate(starter_terms(), 1)]
    return spark.createDataFrame(rows, RULE_SCHEMA)
