"""Read a pipe-delimited audit text file back, record by record.

The file may be one file or a folder of ordered part files. A field in double
quotes can hold line breaks, so lines of text and records differ; records are
what is numbered. Part files are read in parallel, each by one task, and a small
table with one row per file shifts their numbers to those of the whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grandlivre.schema import AUDIT_COLUMNS
from grandlivre.sinks.text import BOM, SEP


class HeaderError(ValueError):
    """The file doesn't begin with the expected column names."""


def read_records(spark: SparkSession, path: str, columns: Sequence[str] = AUDIT_COLUMNS) -> DataFrame:
    """``line_no`` (from 1, the header not counted) and the text of each field.

    Raises :class:`HeaderError` unless the header is exactly ``columns``, after a
    byte-order mark or not. Fields keep their spaces; an empty one is an empty
    string, and so are those that a short record lacks.
    """
    raw = spark.read.schema(", ".join(f"`{c}` string" for c in columns)).csv(
        path, sep=SEP, quote='"', escape='"', multiLine=True, encoding="UTF-8", lineSep="\n", enforceSchema=True, maxCharsPerColumn=-1
    )
    files = sorted(raw.inputFiles())
    first = spark.read.text(files[0]).first() if files else None
    found = first[0].rstrip("\r") if first else ""
    if found.removeprefix(BOM) != SEP.join(columns):
        raise HeaderError(f"{path}: expected the columns {SEP.join(columns)}, found {found[:500]!r}")
    rows = raw.select(F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_row"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_file").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    starts = starts.select("_file", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    numbered = rows.join(F.broadcast(starts), "_file").withColumn("line_no", F.col("_row") + F.col("_shift"))
    return numbered.where(F.col("line_no") > 0).select("line_no", *columns)
