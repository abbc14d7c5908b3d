"""Read the ledger extracts and master files from a folder of Parquet tables.

A folder holds one ``<name>.parquet`` per table. Each read validates the
columns the jobs use (see :mod:`grandlivre.schema`) before any row is read;
column pruning and filter pushdown then happen in the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from grandlivre.schema import REQUIRED, require_columns


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` and check its required columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return require_columns(df, REQUIRED.get(name, []), name)


@dataclass(frozen=True)
class Masters:
    """The mapping master files and the label rule table of one run."""

    accounts: DataFrame
    vendors: DataFrame
    journals: DataFrame
    headers: DataFrame
    rules: DataFrame


@dataclass(frozen=True)
class Inputs:
    """Everything an audit-file run reads."""

    posted: DataFrame
    parked: DataFrame
    masters: Masters
    carry: DataFrame | None = None


def read_masters(spark: SparkSession, folder: str) -> Masters:
    return Masters(
        accounts=read_table(spark, folder, "account_map"),
        vendors=read_table(spark, folder, "vendor_map"),
        journals=read_table(spark, folder, "journal_map"),
        headers=read_table(spark, folder, "header_map"),
        rules=read_table(spark, folder, "label_rules"),
    )


def read_inputs(spark: SparkSession, folder: str, with_carry: bool = False) -> Inputs:
    """Read and validate every input table of an audit-file run."""
    return Inputs(
        posted=read_table(spark, folder, "ledger_posted"),
        parked=read_table(spark, folder, "ledger_parked"),
        masters=read_masters(spark, folder),
        carry=read_table(spark, folder, "carry_forward") if with_carry else None,
    )
