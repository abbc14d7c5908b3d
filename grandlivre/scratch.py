"""Tables that a job writes for itself while it runs."""

from __future__ import annotations

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession

from grandlivre.session import new_work_dir
from grandlivre.sinks.output import filesystem, folder_bytes

#: Stored bytes that one task sorts in a range shuffle. Ledger lines take over ten times as much memory as storage.
TASK_BYTES = 32 << 20


def range_tasks(spark: SparkSession, path: str) -> int:
    """Tasks for a range shuffle of the table stored at ``path``: the session's number, more if the table is large."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-folder_bytes(path) // TASK_BYTES))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` at the new ``path`` and read it back.

    This cuts the lineage: later jobs (sampling for a range shuffle, counts,
    retries after a lost executor) read the written rows instead of
    recomputing the plan that produced them.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Working tables in the session's shared folder, removed at the end of the ``with`` block."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: list[str] = []

    def table(self, df: DataFrame, name: str) -> tuple[DataFrame, str]:
        """``df`` stored in a fresh folder, and that folder."""
        path = new_work_dir(self.spark, name)
        self.paths.append(path)
        return stored(df, path), path

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        for path in self.paths:
            fs, folder = filesystem(path)
            if fs.get_file_info(folder).type == FileType.Directory:
                fs.delete_dir(folder)
