"""Bag comparison of Spark results with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["ledger_posted", "ledger_parked", "carry_forward", "account_map", "vendor_map", "journal_map", "header_map", "label_rules", "tax_codes", "line_tax", "vendor_items", "document_log"]


def canon(v):
    if isinstance(v, Decimal):
        return format(v.quantize(Decimal("0.01")), "f") if v.as_tuple().exponent < 0 else format(v, "f")
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return repr(round(v, 6))
    return v


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def bag(cols: list[str], rows, order: list[str]) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(canon(r[i]) for i in idx) for r in rows)


def assert_same(df, folder: str, sql: str) -> None:
    cols, rows = duck_rows(folder, sql)
    spark_cols = df.columns
    assert sorted(spark_cols) == sorted(cols), (spark_cols, cols)
    got = bag(spark_cols, [tuple(r) for r in df.collect()], cols)
    want = bag(cols, rows, cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
