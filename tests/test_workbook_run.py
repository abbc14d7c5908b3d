"""Workbooks as people fill them in, and checks of the written file. All content is made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from grandlivre.operators.changes import changed_lines
from grandlivre.operators.conformity import breaches
from grandlivre.schema import AUDIT_COLUMNS, AUDIT_SCHEMA
from grandlivre.sources.audit_text import HeaderError, read_records


def audit_text(parts: list[str], header: str | None = None) -> str:
    folder = tempfile.mkdtemp(prefix="grandlivre-text-")
    for n, part in enumerate(parts):
        with open(f"{folder}/part-{n:05}.txt", "w", encoding="utf-8", newline="") as f:
            f.write(("\ufeff" + (header or "|".join(AUDIT_COLUMNS)) + "\n" if n == 0 else "") + part)
    return folder


def record(**fields: str) -> str:
    sound = {"Debit": "1.00", "Credit": "0.00", "EcritureDate": "2019/01/02", "PieceDate": "2019/01/01", "ValidDate": "2019/01/03"}
    return "|".join({**dict.fromkeys(AUDIT_COLUMNS, "x"), **sound, **fields}[c] for c in AUDIT_COLUMNS) + "\n"


def test_breaches_and_numbers_across_quoted_line_breaks(spark):
    path = audit_text(
        [
            record(EcritureNum="1", EcritureLib='"two\nlines, ""quoted"" | piped"') + record(EcritureNum="1", Debit="0.00", Credit="1.00", EcritureLib="  "),
            "",
            record(EcritureNum="2", EcritureDate="2018/12/31", CompAuxLib="", EcritureLet=" ") + record(EcritureNum="2", Debit="0.00", Credit="1.00", ValidDate="2019/01/01"),
            record(EcritureNum="3", PieceDate=" ") + record(EcritureNum="", Debit="0.10", Credit="0.10"),
        ]
    )
    records = read_records(spark, path)
    assert records.orderBy("line_no").first()["EcritureLib"] == 'two\nlines, "quoted" | piped'
    found = {tuple(r) for r in breaches(records).collect()}
    assert found == {
        ("missing_field", 2, "EcritureLib", "1"),
        ("date_order", 3, "EcritureDate", "2"),
        ("date_order", 4, "ValidDate", "2"),
        ("missing_field", 5, "PieceDate", "3"),
        ("missing_field", 6, "EcritureNum", None),
        ("unbalanced_entry", None, None, "3"),
    }


def test_wrong_header_fails(spark):
    with pytest.raises(HeaderError):
        read_records(spark, audit_text([record()], "|".join(AUDIT_COLUMNS[::-1])))


def test_changed_lines_name_columns_in_file_order(spark):
    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in AUDIT_SCHEMA.fields)
    blank = spark.createDataFrame([("posted", n, *[None] * 18) for n in range(4)], f"source string, line_id bigint, {names}")
    delivered = blank.where("line_id < 3")
    current = blank.where("line_id > 0").withColumn("Debit", F.when(F.col("line_id") == 2, 1).cast("decimal(18,2)")).withColumn("JournalLib", F.when(F.col("line_id") == 2, ""))
    got = {tuple(r) for r in changed_lines(delivered, current).collect()}
    assert got == {("posted", 0, "removed", None), ("posted", 2, "changed", "JournalLib,Debit"), ("posted", 3, "added", None)}
