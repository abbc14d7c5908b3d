"""Small helpers shared by the operators: reading inputs, cutting lineage, dropping rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grandlivre.session import ensure_checkpoint_dir, ship_package


#: Rows that a Python worker gets at once. Both sides hold a batch in memory, and texts may be long.
BATCH_ROWS = 1_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ready(spark: SparkSession) -> None:
    """Make Python workers able to import this package, set up the shared folder, keep batches of texts small."""
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, BATCH_ROWS)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files every executor can reach instead of
    recomputing, and Spark plans them with the table's true size.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``df`` whose key is not in the written table ``dropped``; rows with a null key stay.

    Spark broadcasts the keys only if the table is below its broadcast limit.
    """
    gone = dropped.select(F.col(key).alias("__gone"))
    return df.join(gone, df[key] == F.col("__gone"), "left_anti")


def text_of(df: DataFrame, name: str = "text") -> Column:
    """The text column, null as an empty text."""
    return F.coalesce(df[name].cast("string"), F.lit(""))
